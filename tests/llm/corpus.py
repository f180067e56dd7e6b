"""Small synthetic corpora and helpers for the tests."""

import random
import re

import pyarrow.parquet as pq

SYLLABLES = "ka lo mi ne su ra te vo pi da é ün ça ño zu wy".split()

# Common edge cases: nulls, blanks, unusual whitespace, multibyte characters and a very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two WORDS",
    "no\u00a0break \u2003 em\u2028line \x85 next \x1c unit \x00 nul",
    "İSTANBUL ẞ Ärger 𝔘𝔫𝔦 😀😀 日本語の文 конец",
    "x" * 70_000,
]

# Column names that the operators use internally.
CLASHING_NAMES = (
    "row doc content fingerprint leader copy_no leaks verdict kept score size copies weight target "
    "chance lot block line lines key digest shard tie found host path rule payload refers_to "
    "origin place n_rows row_no before unnamed earlier col"
).split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed, n_words, syllables=SYLLABLES):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(text, n_edits, rng, alphabet="abcxyzé😀"):
    for _ in range(n_edits):
        pos = rng.randrange(len(text) + 1)
        n_inserted, n_deleted = rng.choice([(1, 0), (0, 1), (1, 1)])
        text = text[:pos] + rng.choice(alphabet) * n_inserted + text[pos + n_deleted :]
    return text


def edit_distances(pattern, text, anywhere=False):
    """Return the edit distance from ``pattern`` to each prefix of ``text``.

    If ``anywhere`` is set, return the distance to the closest substring ending at each position.
    """
    row = [0 if anywhere else column for column in range(len(text) + 1)]
    for row_idx, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [row_idx]
        for column, char in enumerate(text):
            row.append(
                min(
                    prev_row[column] + (char != pattern_char),
                    prev_row[column + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row


def make_documents_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id bigint, text string")


def with_clashing_columns(df):
    return df.selectExpr("*", *(f"'{name}!' AS `{name}`" for name in CLASHING_NAMES))


def read_sample_table(sample_dir, name):
    return pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()


def sorted_rows(rows):
    return sorted(map(tuple, rows), key=repr)
