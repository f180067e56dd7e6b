"""Column expressions for names and email addresses."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def mail_domain(email: Column) -> Column:
    """Return the lowercased, untrimmed text after the last '@', or '' if there is no '@'."""
    return F.when(
        email.contains("@"), F.lower(F.substring_index(email, "@", -1))
    ).otherwise("")


def normalize_unique_key(text: Column, ignore_accents: bool = False) -> Column:
    """Normalise a unique key for comparison by lowercasing and optionally stripping accents."""
    return strip_accents(F.lower(text)) if ignore_accents else F.lower(text)


def strip_accents(text: Column) -> Column:
    """Apply canonical decomposition (NFD) and remove nonspacing marks.

    Spark has no built-in Unicode normalisation, so this uses an Arrow UDF. Only non-ASCII values
    are passed to it.
    """
    non_ascii = F.when(F.octet_length(text) > F.length(text), text)
    decomposed = F.arrow_udf(_normalize_nfd, StringType())(non_ascii)
    return F.coalesce(F.regexp_replace(decomposed, r"\p{Mn}", ""), text)


def _normalize_nfd(values: pa.Array) -> pa.Array:
    return pc.utf8_normalize(values, "NFD")
