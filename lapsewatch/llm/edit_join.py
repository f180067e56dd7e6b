"""The parts of a join of strings within an edit budget, with no Python in tasks.

The index keys follow Li, Deng, Wang and Feng, "Pass-Join: a partition-based method for similarity
joins", 2011. The distance is the bit-parallel recurrence of Wu and Manber, "Fast text searching
allowing errors", 1992, confined to a band of diagonals. Its band must fit one machine word, so
budgets that grow with the length use the furthest-reaching diagonals of Ukkonen, "Algorithms for
approximate string matching", 1985.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CLASSES_PER_DOUBLING = 4
_ZONE_BITS = 8
_MAX_STRIDE = 4
_LEADING_BYTES = r"[\xC0-\xFF][\x80-\xBF]*(?=[\x80-\xBF])"
_CHAR_BYTES = 4
_SHORT_RUN = 4
_FEW_EDITS = 24
_MANY_EDITS = 60
# Long snippets tell unrelated strings apart at the least cost, and short ones count more edits.
_LONG_SNIPPET = 12
_SHORT_SNIPPET = 4
_SKETCH_STEP = 4
_LONG_CHARS = 500
_BLOCK_CHARS = 48
_ANCHOR_CHARS = 10
_ANCHOR_DRIFT = 24
_TRIPLE_WORDS = [f"triples_{number}" for number in range(16)]
SKETCH_WORDS = ["singles", *_TRIPLE_WORDS]


@dataclass(frozen=True)
class EditBudget:
    """Strings may be ``edits`` apart, or ``rate`` times the longer one's length if that is more."""

    edits: int
    rate: float

    def of(self, length: Column) -> Column:
        """The edits allowed when the longer string has this length."""
        return F.greatest(F.floor(length * self.rate + 1e-9), F.lit(self.edits)).cast(
            "int"
        )

    def reach(self, length: Column) -> Column:
        """The length of the longest string that can be close to one of this length."""
        return F.greatest(
            F.floor(length / (1 - self.rate) + 1e-6), length + self.edits
        ).cast("int")


def with_length_classes(lines: DataFrame, budget: EditBudget) -> DataFrame:
    """Each row once for the ``length_class`` of its ``length`` and each longer one within reach."""
    length = F.col("length")
    classes = F.sequence(_size_class(length), _size_class(budget.reach(length)))
    return lines.withColumn("length_class", F.explode(classes))


def with_excerpts(lines: DataFrame, budget: EditBudget, min_chars: int) -> DataFrame:
    """Per ``zone`` of a length class, the ``characters`` of a ``line`` that can hold its segments.

    Two close lines meet in the class of the longer one. Their alignment falls into one more piece
    than they are allowed edits, cut from both ends wherever the line that is ahead has gone another
    ``width``. One piece, the ``rank``-th from its end, is unedited and has at most ``rank`` edits
    on that side. So it is a segment of one line, and the other holds it at most ``rank`` characters
    nearer that end. A zone is one end and one class of ranks, which keeps the excerpts in
    proportion to the length. Each tells how many ``segments`` it holds, after a ``lead`` of other
    characters.
    """
    length, number, width = map(F.col, ("length", "length_class", "width"))
    part, low, high, start, stop = map(F.col, ("part", "low", "high", "start", "stop"))
    side, ranks = part % 2, F.shiftright(part, 1)
    shortest = F.greatest(_class_lower_bound(number), F.lit(min_chars))
    widest = shortest / (F.greatest(shortest * budget.rate, F.lit(budget.edits)) + 1)
    layout = {
        "width": F.greatest(widest.cast("int"), F.lit(1)),
        "sought": F.least(
            _class_edit_budget(number, budget), budget.of(budget.reach(length))
        ),
    }
    parts = F.sequence(F.lit(0), 2 * _size_class(F.shiftright("sought", 1)) + 1)
    highest_rank = F.least(
        _class_lower_bound(ranks + 1) - 1, F.shiftright(F.col("sought") - side, 1)
    )
    segments = F.greatest((stop / width).cast("int") - low, F.lit(0))
    offset = F.when(side == 0, start).otherwise(length - stop)
    return (
        _with_single_byte_chars(lines.withColumns(layout))
        .withColumn("part", F.explode(parts))
        .withColumns({"low": _class_lower_bound(ranks), "high": highest_rank})
        .withColumn("start", low * (width - 1))
        .withColumn("stop", F.least((high + 1) * width, length))
        .filter((low <= high) & (start + width <= length))
        .select(
            "line_id",
            (F.shiftleft(number, _ZONE_BITS) + part).alias("zone"),
            "width",
            F.least(F.sqrt(2 * low + 1), width / 5 + 1, F.lit(_MAX_STRIDE)).alias(
                "stride"
            ),
            segments.alias("segments"),
            F.when(side == 0, low)
            .otherwise(stop - (low + segments) * width)
            .alias("lead"),
            _slice_characters(offset, stop - start).alias("characters"),
        )
    )


def segment_keys(excerpts: DataFrame, thinned: bool) -> tuple[DataFrame, DataFrame]:
    """Each ``key`` that an excerpt is indexed under, and each that it probes with.

    The probes include the former, marked as ``indexed``. If ``thinned``, only every ``stride``-th
    place is probed; in return a segment is indexed by its pieces at ``stride`` consecutive places.

    A segment moves by its rank at most. While that is less than its width, a place can hold only
    one rank or none, so the rank is part of the key and the places in between are not probed.
    """
    zone, width, lead, at = map(F.col, ("zone", "width", "lead", "at"))
    stride = F.col("stride").cast("int") if thinned else F.lit(1)
    piece = width - stride + 1
    own_chars = F.col("segments") * width
    last = F.octet_length("characters") - piece
    excerpts = excerpts.withColumn(
        "low", _class_lower_bound(F.shiftright(zone % 2**_ZONE_BITS, 1))
    )
    inwards = F.when(zone % 2 == 0, at - lead).otherwise(lead + own_chars - at - piece)
    from_end = F.col("low") * width + inwards
    rank = F.call_function("div", from_end + width - stride, width)
    scope = F.shiftleft(F.least(rank, width - stride), 32) + zone
    key = F.xxhash64(scope, _slice_characters(at, piece)).alias("key")

    last_own = F.least(lead + own_chars - 1, last)
    starts = F.when(lead <= last_own, F.sequence(lead, last_own, width))
    index = excerpts.withColumn("at", F.explode(starts))
    probes = excerpts.withColumn("at", F.explode(F.sequence(F.lit(0), last)))
    # A plain filter would drop nulls on this side only, which could then not share its shuffle.
    probes = probes.filter((from_end >= rank * (width - 1)).eqNullSafe(True))
    indexed = (at - lead).between(0, own_chars - 1) & ((at - lead) % width < stride)
    if thinned:
        index = index.withColumn("at", F.explode(F.sequence(at, at + stride - 1)))
        probes = probes.filter(indexed | (at % stride == 0))
    return (
        index.select("line_id", "zone", key),
        probes.select("line_id", "zone", key, indexed.alias("indexed")),
    )


def segments_per_zone(length_class: Column, budget: EditBudget) -> Column:
    """The most segments that a line of this class has in one zone."""
    ranks = _size_class(F.shiftright(_class_edit_budget(length_class, budget), 1))
    return _class_lower_bound(ranks + 1) - _class_lower_bound(ranks)


def zone_edits(zone: Column, budget: EditBudget) -> Column:
    """The budget of the longest line that can be indexed in this zone."""
    return _class_edit_budget(F.shiftright(zone, _ZONE_BITS), budget)


def projection_keys(text: Column, max_edits: Column) -> Column:
    """Hashes of which two strings within ``max_edits`` share at least one.

    The alphabet is dealt into ``2 * max_edits + 1`` classes, and each hash covers the string's
    characters of one class. An edit touches two classes at most, so one is left untouched.
    """
    classes = 2 * max_edits + 1
    numbers = F.sequence(F.lit(0), classes - 1)

    def project(known: Column, number: Column) -> Column:
        return F.xxhash64(
            number, F.filter(known, lambda code: code % classes == number)
        )

    return _evaluate_once(
        _char_codes(text),
        lambda codes: F.transform(numbers, lambda n: project(codes, n)),
    )


def parity_sketches(lines: DataFrame) -> DataFrame:
    """Per ``line_id`` the ``SKETCH_WORDS``: bits that flip per character and per triple.

    A row covers several characters, and a triple's hash is made of its characters' hashes.
    """
    at = F.col("at")
    length = F.col("length")
    places = range(_SKETCH_STEP)

    def triple(place: int) -> Column:
        parts = (F.shiftright(f"hash_{place + step}", 10 * step) for step in range(3))
        return reduce(Column.bitwiseXOR, parts)

    def word_mask(place: int) -> Column:
        word = F.shiftright(f"triple_{place}", 6).bitwiseAND(len(_TRIPLE_WORDS) - 1)
        return F.call_function("shiftleft", (at + place < length).cast("bigint"), word)

    def parity(counts: Callable[[Column], Column], hashed: str) -> Column:
        bits = (
            F.call_function(
                "shiftleft", counts(F.col(f"mask_{place}")), F.col(f"{hashed}_{place}")
            )
            for place in places
        )
        return F.bit_xor(reduce(Column.bitwiseXOR, bits))

    singles = parity(lambda mask: (mask != 0).cast("bigint"), "hash").alias("singles")
    triples = [
        parity(lambda mask: F.shiftright(mask, number).bitwiseAND(1), "triple").alias(
            name
        )
        for number, name in enumerate(_TRIPLE_WORDS)
    ]
    return (
        _with_single_byte_chars(lines)
        .withColumn(
            "at", F.explode(F.sequence(F.lit(0), length - 1, F.lit(_SKETCH_STEP)))
        )
        .withColumns(
            {
                f"hash_{n}": F.hash(_slice_characters(at + n, 1))
                for n in range(_SKETCH_STEP + 2)
            }
        )
        .withColumns({f"triple_{place}": triple(place) for place in places})
        .withColumns({f"mask_{place}": word_mask(place) for place in places})
        .groupBy("line_id")
        .agg(singles, *triples)
    )


def passes_sketch_filter(
    left: str, right: str, length_gap: Column, max_edits: Column
) -> Column:
    """False only if the sketches of two named tables prove strings over ``max_edits`` apart.

    A replacement flips at most 2 single and 6 triple bits. An insertion or deletion flips one fewer
    of each, and there are at least as many of those as the lengths differ.
    """
    return (
        (length_gap <= max_edits)
        & (_word_hamming_distance(left, right, "singles") + length_gap <= 2 * max_edits)
        & (trigram_sketch_distance(left, right) + length_gap <= 6 * max_edits)
    )


def trigram_sketch_distance(left: str, right: str) -> Column:
    """In how many triple bits two sketches differ; closer strings tend to differ in fewer."""
    return sum(_word_hamming_distance(left, right, word) for word in _TRIPLE_WORDS)


def is_within_edit_budget(left: Column, right: Column, budget: EditBudget) -> Column:
    """Whether the edit distance of two strings is within the budget."""
    narrow = banded_distance(left, right, budget.edits)
    trimmed = _strip_common_affixes(left, right)
    at_most = _evaluate_once(
        trimmed, lambda pair: _edit_distance_upper_bound(pair[0], pair[1])
    )

    def within(allowed: Column) -> Column:
        # The exact check takes time by the square of the edits, so cheaper bounds go first.
        is_long = allowed > _FEW_EDITS
        is_costly = allowed > _MANY_EDITS
        return (
            F.when(allowed == budget.edits, narrow.isNotNull())
            .when(
                is_long & _fails_substring_filter(left, right, allowed, _LONG_SNIPPET),
                False,
            )
            .when(is_costly & (at_most <= allowed), True)
            .when(
                is_costly
                & _fails_substring_filter(left, right, allowed, _SHORT_SNIPPET),
                False,
            )
            .otherwise(_within_edits(left, right, allowed))
        )

    return _evaluate_once(
        budget.of(F.greatest(F.length(left), F.length(right))), within
    )


def banded_distance(left: Column, right: Column, max_edits: int) -> Column:
    """The edit distance of two strings in characters, or null if it exceeds ``max_edits``."""
    ends_trimmed = _strip_common_affixes(left, right)
    # A shared first character changes no distance, and keeps an empty string from splitting oddly.
    characters = F.transform(
        ends_trimmed, lambda text: F.split(F.concat(F.lit("^"), text), "")
    )
    return _evaluate_once(
        characters, lambda pair: _bit_parallel_distance(pair[0], pair[1], max_edits)
    )


def _bit_parallel_distance(pattern: Column, text: Column, max_edits: int) -> Column:
    """After ``j`` characters of ``text``, bit ``max_edits + d`` of word ``e`` says that they are
    within ``e`` edits of the first ``j + d`` characters of ``pattern``."""
    diagonals = range(-max_edits, max_edits + 1)

    def matches(char: Column, position: Column) -> Column:
        bits = (
            F.when(F.get(pattern, position + diagonal) == char, 1 << bit).otherwise(0)
            for bit, diagonal in enumerate(diagonals)
        )
        return reduce(Column.bitwiseOR, bits)

    def advance(words: Column, matching: Column) -> Column:
        advanced = [words[0].bitwiseAND(matching)]
        for edits in range(1, max_edits + 1):
            kept = words[edits].bitwiseAND(matching)
            replaced = words[edits - 1]
            inserted = F.shiftright(replaced, 1)
            deleted = F.shiftleft(advanced[-1], 1)
            advanced.append(
                reduce(Column.bitwiseOR, [kept, replaced, inserted, deleted])
            )
        return F.array(*advanced)

    def fewest_edits(words: Column) -> Column:
        gap = F.size(pattern) - F.size(text)
        reached = (
            F.when(F.getbit(words[edits], gap + max_edits) == 1, edits)
            for edits in range(max_edits + 1)
        )
        return F.when(F.abs(gap) <= max_edits, F.coalesce(*reached))

    start = F.lit([((2 << edits) - 1) << max_edits for edits in range(max_edits + 1)])
    return F.aggregate(
        F.transform(text, matches), start.cast("array<int>"), advance, fewest_edits
    )


def _within_edits(left: Column, right: Column, max_edits: Column) -> Column:
    """Edit by edit, the front holds how far into ``left`` each diagonal gets, until one is through.

    It keeps only the diagonals from which the remaining edits can make up the gap in length.
    """

    def search(pair: Column) -> Column:
        a, b, most, gap = (pair[name] for name in ("a", "b", "most", "gap"))

        def lowest(edits: Column) -> Column:
            return F.greatest(-edits, gap - most + edits)

        def is_through(front: Column) -> Column:
            return F.array_max(front) > F.octet_length(a)

        def advance(front: Column, edits: Column) -> Column:
            def after_edit(place: Column) -> Column:
                consumed = (
                    F.greatest(F.get(front, place), F.get(front, place + 1))
                    + _CHAR_BYTES
                )
                return F.greatest(F.get(front, place - 1), consumed)

            low = lowest(edits)
            high = F.least(edits, gap + most - edits)
            first = lowest(edits - 1)
            starts = F.transform(F.sequence(low - first, high - first), after_edit)
            shifts = F.sequence(
                low * _CHAR_BYTES, high * _CHAR_BYTES, F.lit(_CHAR_BYTES)
            )
            moved = F.zip_with(
                starts, shifts, lambda at, shift: _next_mismatch(a, b, at, shift)
            )
            return F.when(is_through(front), front).otherwise(moved)

        start = F.array(_next_mismatch(a, b, F.lit(1), F.lit(0)))
        through = F.aggregate(F.sequence(F.lit(1), most), start, advance, is_through)
        return F.when(F.abs(gap) <= most, through).otherwise(False)

    fields = {
        "a": F.encode(left, "UTF-32"),
        "b": F.encode(right, "UTF-32"),
        "most": max_edits,
        "gap": F.length(right) - F.length(left),
    }
    return _evaluate_once(
        F.struct(*(value.alias(name) for name, value in fields.items())), search
    )


def _next_mismatch(left: Column, right: Column, at: Column, shift: Column) -> Column:
    """Where UTF-32 text first differs, from byte ``at`` on, from another ``shift`` bytes ahead."""

    def agree(start: Column, size: Column | int) -> Column:
        return F.substring(left, start, size) == F.substring(right, start + shift, size)

    def extend(known: Column, power: Column) -> Column:
        size = F.call_function("shiftleft", F.lit(_CHAR_BYTES), power)
        return F.when(agree(known, size), known + size).otherwise(known)

    # Most runs end at once, and few of the others need a binary search over the whole length.
    is_long = agree(at, _CHAR_BYTES << _SHORT_RUN)
    top = F.when(is_long, F.log2(F.octet_length(left) / _CHAR_BYTES + 1)).otherwise(
        _SHORT_RUN - 1
    )
    found = F.aggregate(F.sequence(top.cast("int"), F.lit(0), F.lit(-1)), at, extend)
    for size in reversed(range(0, _SHORT_RUN * _CHAR_BYTES, _CHAR_BYTES)):
        found = F.when(agree(at, size + _CHAR_BYTES), found).otherwise(
            at + size if size else at
        )
    return found


def _fails_substring_filter(
    left: Column, right: Column, max_edits: Column, chars: int
) -> Column:
    """Whether ``right`` lacks more than ``max_edits`` snippets of ``left``, each worth an edit.

    A snippet can have moved only so far that the other edits still make up the gap in length.
    """

    def search(pair: Column) -> Column:
        a, b, most, lag = (pair[name] for name in ("a", "b", "most", "lag"))

        def is_lost(at: Column) -> Column:
            nearby = F.substring(b, F.greatest(at - lag, F.lit(1)), most + chars)
            return ~F.contains(nearby, F.substring(a, at, chars))

        starts = F.sequence(F.lit(1), F.octet_length(a) + 1, F.lit(chars))
        return F.size(F.filter(starts, is_lost)) > most

    fields = {
        "a": _last_bytes(left, F.length(left)),
        "b": _last_bytes(right, F.length(right)),
        "most": max_edits,
        "lag": F.shiftright(max_edits + F.length(left) - F.length(right), 1),
    }
    return _evaluate_once(
        F.struct(*(value.alias(name) for name, value in fields.items())), search
    )


def _edit_distance_upper_bound(left: Column, right: Column) -> Column:
    """No less than the edit distance: its sum over short blocks, cut where the strings agree."""

    def rest(left: Column, right: Column, edits: Column, cut: Column) -> Column:
        return F.struct(
            left.alias("a"), right.alias("b"), edits.alias("edits"), cut.alias("cut")
        )

    def distance(a: Column, b: Column) -> Column:
        return F.when(a == b, 0).otherwise(F.levenshtein(a, b))

    def advance(state: Column, _: Column) -> Column:
        a, b, edits, cut = (state[name] for name in ("a", "b", "edits", "cut"))
        nearby = F.substring(
            b, cut + 1 - _ANCHOR_DRIFT, 2 * _ANCHOR_DRIFT + _ANCHOR_CHARS
        )

        def cut_at(found: Column) -> Column:
            other_cut = cut - _ANCHOR_DRIFT + found - 1
            total = edits + distance(F.left(a, cut), F.left(b, other_cut))
            after = rest(F.substr(a, cut + 1), F.substr(b, other_cut + 1), total, block)
            return F.when(found > 0, after).otherwise(rest(a, b, edits, cut + block))

        found = F.position(F.substring(a, cut + 1, _ANCHOR_CHARS), nearby)
        return F.when(cut > _LONG_CHARS, state).otherwise(_evaluate_once(found, cut_at))

    def finish(state: Column) -> Column:
        longer = F.greatest(F.length(state["a"]), F.length(state["b"]))
        last = F.when(longer > _LONG_CHARS, longer).otherwise(
            distance(state["a"], state["b"])
        )
        return state["edits"] + last

    block = F.lit(_BLOCK_CHARS)
    blocks = F.sequence(block, F.greatest(F.length(left) - _ANCHOR_CHARS, block), block)
    return F.aggregate(blocks, rest(left, right, F.lit(0), block), advance, finish)


def _strip_common_affixes(left: Column, right: Column) -> Column:
    return _evaluate_once(
        _strip_common_prefix_and_reverse(F.array(left, right)),
        _strip_common_prefix_and_reverse,
    )


def _strip_common_prefix_and_reverse(pair: Column) -> Column:
    """Both strings without their common start, which a binary search finds, and reversed."""

    def trim(shorter: Column) -> Column:
        def extend(known: Column, power: Column) -> Column:
            longer = F.least(known + F.pow(2, power).cast("int"), shorter)
            agree = F.left(pair[0], longer) == F.left(pair[1], longer)
            return F.when(agree, longer).otherwise(known)

        powers = F.sequence(F.log2(shorter + 1).cast("int"), F.lit(0), F.lit(-1))
        return _evaluate_once(
            F.aggregate(powers, F.lit(0), extend),
            lambda common: F.transform(
                pair, lambda text: F.reverse(F.substr(text, common + 1))
            ),
        )

    return _evaluate_once(F.least(F.length(pair[0]), F.length(pair[1])), trim)


def _word_hamming_distance(left: str, right: str, word: str) -> Column:
    return F.bit_count(F.col(f"{left}.{word}").bitwiseXOR(F.col(f"{right}.{word}")))


def _size_class(value: Column) -> Column:
    """Small numbers are a class each, and classes then double in size as the numbers do."""
    per = _CLASSES_PER_DOUBLING
    doublings = F.greatest(F.floor(F.log2((value + 0.5) / per)), F.lit(0)).cast("int")
    return per * doublings + F.call_function("shiftright", value, doublings)


def _class_lower_bound(number: Column) -> Column:
    """The smallest value in a class."""
    per = _CLASSES_PER_DOUBLING
    doublings = F.greatest(
        F.call_function("div", number, F.lit(per)).cast("int") - 1, F.lit(0)
    )
    return F.call_function("shiftleft", number - per * doublings, doublings)


def _class_edit_budget(length_class: Column, budget: EditBudget) -> Column:
    return budget.of(_class_lower_bound(length_class + 1) - 1)


def _with_single_byte_chars(lines: DataFrame) -> DataFrame:
    """Add the ``line`` at one byte per character, through a generator so that it is made once."""
    characters = _last_bytes(F.col("line"), F.col("length"))
    return lines.withColumn("characters", F.explode(F.array(characters)))


def _last_bytes(text: Column, length: Column) -> Column:
    """Each character's last byte in UTF-8. That some share it only makes strings look closer."""
    utf8 = text.cast("binary")
    last_bytes = F.regexp_replace(F.decode(utf8, "ISO-8859-1"), _LEADING_BYTES, "")
    narrow = F.when(F.octet_length(text) == length, utf8)
    return narrow.otherwise(F.encode(last_bytes, "ISO-8859-1"))


def _slice_characters(offset: Column, width: Column | int) -> Column:
    """Some of the ``characters``, at a cost that doesn't grow with the offset."""
    return F.substring("characters", offset + 1, width)


def _char_codes(text: Column) -> Column:
    return F.transform(F.split(text, ""), lambda char: F.ascii(char))


def _evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often a loop in the body uses it."""
    return F.transform(F.array(value), body)[0]
