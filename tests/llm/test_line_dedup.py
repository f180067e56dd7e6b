import random
import re
from itertools import product
from string import ascii_uppercase

import pytest
from pyspark.sql import functions as F

from lapsewatch.llm import edit_join, line_dedup, queries
from lapsewatch.llm.edit_join import EditBudget, is_within_edit_budget, banded_distance
from lapsewatch.llm.frames import settle
from lapsewatch.llm.line_dedup import remove_repeated_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    edit_distances,
    apply_random_edits,
    sorted_rows,
    random_text,
    with_clashing_columns,
)
from tests.support import SimulatedCrash, settings


def brute_force_removed_lines(docs, max_edits, min_chars, percent=0):
    lines_df = docs.selectExpr(
        "doc_id", "posexplode(split(text, '\\n')) AS (line_no, line)"
    )
    lines_df = lines_df.filter("trim(line) <> ''").withColumn("n", F.length("line"))
    budget_sql = f"int(greatest({max_edits}, greatest(a.n, b.n) * {percent} div 100))"
    join_condition = f"""
        (a.doc_id, a.line_no) > (b.doc_id, b.line_no) AND abs(a.n - b.n) <= {budget_sql}
        AND (a.line = b.line
             OR least(a.n, b.n) >= {min_chars} AND levenshtein(a.line, b.line, {budget_sql}) >= 0)
    """
    duplicates_df = lines_df.alias("a").join(
        lines_df.alias("b"), F.expr(join_condition), "left_semi"
    )
    return sorted(map(tuple, duplicates_df.select("doc_id", "line_no").collect()))


def removed_lines(result):
    return sorted(
        (row.doc_id, line_no) for row in result.collect() for line_no in row.removed
    )


def replace_random_span(line, span_length, rng):
    start = rng.randrange(len(line) - span_length + 1)
    return (
        line[:start]
        + "".join(rng.choices(ascii_uppercase, k=span_length))
        + line[start + span_length :]
    )


@pytest.mark.parametrize("max_edits", [0, 1, 3])
def test_banded_distance_matches_full_edit_distance(spark, max_edits):
    rng = random.Random(max_edits)
    texts = ["".join(rng.choices("ab😀", k=rng.randrange(14))) for _ in range(1500)]
    pairs = [
        (text, apply_random_edits(text, rng.randrange(6), rng, "ab😀"))
        for text in texts
    ]
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    actual = pairs_df.select(
        banded_distance(F.col("a"), F.col("b"), max_edits)
    ).collect()
    distances = [edit_distances(a, b)[-1] for a, b in pairs]
    assert [row[0] for row in actual] == [
        d if d <= max_edits else None for d in distances
    ]


@pytest.mark.parametrize(("max_edits", "bucket_lines"), [(1, 16), (2, 3), (3, 16)])
def test_similarity_join_matches_brute_force(spark, max_edits, bucket_lines):
    rng = random.Random(max_edits)
    originals = [random_text(length, 40)[:length] for length in range(3, 130)]
    lines = [apply_random_edits(line, rng.randrange(4), rng) for line in originals * 5]
    lines += [
        f"Visitor number {rng.randrange(3000)} of this made-up site" for _ in range(250)
    ]
    rng.shuffle(lines)
    docs = make_documents_df(
        spark, [(i, "\n".join(lines[i : i + 5])) for i in range(0, len(lines), 5)]
    )
    result = remove_repeated_lines(docs, max_edits, 6, bucket_lines)
    assert removed_lines(result) == brute_force_removed_lines(docs, max_edits, 6)


def test_edit_budget_check_matches_full_edit_distance(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices("ab😀", k=rng.randrange(50))) for _ in range(800)]
    pairs = [
        (text, apply_random_edits(text, rng.randrange(16), rng, "ab😀"))
        for text in texts
    ]
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    actual = pairs_df.select(
        is_within_edit_budget(F.col("a"), F.col("b"), EditBudget(2, 0.2))
    ).collect()
    expected = [
        edit_distances(a, b)[-1] <= max(2, len(a) // 5, len(b) // 5) for a, b in pairs
    ]
    assert [row[0] for row in actual] == expected


def test_length_proportional_budget_finds_all_duplicates(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_PASS_CHARS", 500_000)
    rng, lines = random.Random(0), []
    for length in [*range(15, 700), 1023, 1024, 3000]:
        line = edited = random_text(length, length)[:length]
        # Evenly spaced edits are the worst case: fewest intact segments and largest shifts.
        edits = max(2, length // 20) + rng.choice([0, 0, 1])
        inserted, deleted = rng.choice([(1, 0), (0, 1), (1, 1)])
        step = min(rng.randint(14, 19), length // edits)
        positions = [
            n // 2 * step if n % 2 else length - 1 - n // 2 * step for n in range(edits)
        ]
        for pos in sorted(positions, reverse=True):
            edited = edited[:pos] + "😀" * inserted + edited[pos + deleted :]
        lines += [line, edited]
    lines += [f"{random_text(1, 25)} {random_text(seed, 3)}" for seed in range(150)]
    lines += ["ab" * count for count in (200, 209, 230)]
    rng.shuffle(lines)
    docs = make_documents_df(
        spark, [(i, "\n".join(lines[i : i + 5])) for i in range(0, len(lines), 5)]
    )
    result = remove_repeated_lines(docs, error_rate=0.05)
    assert removed_lines(result) == brute_force_removed_lines(docs, 2, 20, percent=5)


def test_shuffles_only_by_zone_before_join(spark, monkeypatch, capsys):
    def explain_first_keyed_df(df):
        if "key" not in df.columns:
            return settle(df)
        df.explain()
        raise SimulatedCrash

    monkeypatch.setattr(line_dedup, "settle", explain_first_keyed_df)
    with pytest.raises(SimulatedCrash):
        remove_repeated_lines(
            make_documents_df(spark, [(1, random_text(1, 100))]), error_rate=0.05
        )
    plan_below_join = capsys.readouterr().out.rpartition("Join")[2]
    assert set(re.findall(r"hashpartitioning\((.*)#\w+, \d+\)", plan_below_join)) == {
        "zone"
    }


def test_oversized_zones_find_all_duplicates_and_verify_each_pair_once(
    spark, monkeypatch
):
    original_verify = line_dedup._verified_seekers
    verified_pairs = []

    def spy_verify(pairs, *args):
        verified_pairs.extend(pairs.select("seeker_id", "other_id").collect())
        return original_verify(pairs, *args)

    monkeypatch.setattr(line_dedup, "_verified_seekers", spy_verify)
    monkeypatch.setattr(line_dedup, "_ZONE_SEGMENTS", 20)
    rng = random.Random(0)
    originals = [random_text(length, length)[:length] for length in range(20, 900, 7)]
    lines = [
        apply_random_edits(line, len(line) // 20 + rng.randrange(2), rng)
        for line in originals
    ]
    lines += originals + [
        f"{random_text(seed, 12)[:30]}{'-' * 400}" for seed in range(60)
    ]
    rng.shuffle(lines)
    docs = make_documents_df(spark, enumerate(lines))
    result = remove_repeated_lines(docs, error_rate=0.05)
    assert removed_lines(result) == brute_force_removed_lines(docs, 2, 20, percent=5)
    assert verified_pairs and len(verified_pairs) == len(set(verified_pairs))


def test_edit_budget_check_matches_levenshtein_for_long_strings(spark):
    rng = random.Random(0)
    texts = [random_text(seed, rng.randrange(80, 250)) for seed in range(100)] + [
        "ab😀" * 300
    ] * 10
    pairs = [
        (text, apply_random_edits(text, len(text) // 20 + rng.randint(-9, 9), rng))
        for text in texts
    ]
    pairs += [(text, f"!{text[:200]}{text[230:]}?") for text in texts[:30]] + [
        texts[:2]
    ]
    comparison_df = spark.createDataFrame(pairs, "a string, b string").select(
        is_within_edit_budget(F.col("a"), F.col("b"), EditBudget(2, 0.05)),
        F.expr("levenshtein(a, b) <= greatest(length(a), length(b)) div 20"),
    )
    assert set(map(tuple, comparison_df.collect())) == {(True, True), (False, False)}


@pytest.mark.parametrize("percent", [5, 25])
def test_edit_budget_check_is_exact_at_boundary(spark, percent):
    rng, pairs = random.Random(percent), []
    for length in [*range(60, 400, 17), 1300, 1500]:
        max_edits = length * percent // 100
        base_texts = (
            random_text(length, length),
            random_text(length, length, "日本😀𝔘éa"),
            "ab" * length,
        )
        for text, edits in product(
            [text[:length] for text in base_texts], (max_edits, max_edits + 1)
        ):
            substituted = re.sub(
                f"(.{{{length // edits - 1}}}).", r"\1#", text, count=edits
            )
            shifted = text[edits // 2 :] + "#" * (edits - edits // 2)
            variants = (
                text[edits:],
                text[:-edits],
                substituted,
                shifted,
                apply_random_edits(text, edits, rng),
            )
            pairs += [
                pair
                for variant in variants
                for pair in ((text, variant), (variant, text))
            ]
    comparison_df = spark.createDataFrame(pairs, "a string, b string").select(
        is_within_edit_budget(F.col("a"), F.col("b"), EditBudget(2, percent / 100)),
        F.expr(
            f"levenshtein(a, b) <= greatest(length(a), length(b)) * {percent} div 100"
        ),
    )
    assert set(map(tuple, comparison_df.collect())) == {(True, True), (False, False)}


def test_sketch_filter_prunes_lines_before_verification_shuffle(spark, monkeypatch):
    original_verify = line_dedup._verified_seekers
    shuffled_lines = set()

    def spy_verify(pairs, texts, budget):
        shuffled_lines.update(row.line for row in texts.collect())
        return original_verify(pairs, texts, budget)

    monkeypatch.setattr(line_dedup, "_verified_seekers", spy_verify)
    lines = [
        f"{random_text(0, 10)} {random_text(seed, 100)}"[:300] for seed in range(1, 11)
    ]
    lines.append(f"{lines[0][:-5]}#####")
    result = remove_repeated_lines(
        make_documents_df(spark, enumerate(lines)), error_rate=0.05
    )
    assert removed_lines(result) == [(10, 0)]
    assert shuffled_lines == {lines[0], lines[10]}


def test_line_variants_are_searched_in_few_hot_buckets(spark, monkeypatch):
    original_search = line_dedup._search_buckets
    hot_entry_counts = []

    def spy_search(entries, *args):
        hot_entry_counts.append(entries.filter("tiles > 1").count())
        return original_search(entries, *args)

    monkeypatch.setattr(line_dedup, "_search_buckets", spy_search)
    rng = random.Random(0)
    lines = [
        apply_random_edits(random_text(1, 200)[:600], rng.randrange(10, 25), rng)
        for _ in range(120)
    ]
    docs = make_documents_df(spark, enumerate(lines))
    result = remove_repeated_lines(docs, error_rate=0.05)
    assert removed_lines(result) == brute_force_removed_lines(docs, 2, 20, percent=5)
    assert 0 < hot_entry_counts[0] < 30 * len(lines)


def test_unmatched_variants_produce_few_duplicate_pairs_across_buckets(
    spark, monkeypatch
):
    rng, lines = random.Random(0), []
    for _ in range(200):
        words = random_text(1, 70).split()
        for i in rng.sample(range(len(words)), rng.randint(1, 5)):
            words[i] = "".join(rng.choices("QWXYZ", k=len(words[i])))
        lines.append(" ".join(words))
    docs = make_documents_df(spark, enumerate(lines))
    original_distinct = type(docs).distinct
    candidate_pairs = []

    def spy_distinct(df):
        if "other_id" in df.columns:
            candidate_pairs.extend(df.collect())
        return original_distinct(df)

    monkeypatch.setattr(type(docs), "distinct", spy_distinct)
    removed = removed_lines(remove_repeated_lines(docs, error_rate=0.05))
    assert removed == brute_force_removed_lines(docs, 2, 20, percent=5)
    assert 20 < len(removed) < 180
    assert 0 < len(candidate_pairs) < 1.5 * len(set(candidate_pairs))


def test_unmatched_variants_are_not_materialized_as_pairs(spark, monkeypatch):
    materialized_counts = []

    def spy_settle(df):
        df = settle(df)
        materialized_counts[-1] += df.count()
        return df

    monkeypatch.setattr(line_dedup, "settle", spy_settle)
    rng = random.Random(0)
    line = random_text(1, 40)[:120]
    for size in (200, 800):
        materialized_counts.append(0)
        docs = make_documents_df(
            spark, enumerate(replace_random_span(line, 9, rng) for _ in range(size))
        )
        removed = removed_lines(remove_repeated_lines(docs, error_rate=0.05))
        assert removed == brute_force_removed_lines(docs, 2, 20, percent=5)
        assert len(removed) < size / 20
    assert materialized_counts[1] < 6 * materialized_counts[0]


def test_finds_single_match_in_any_block_of_variant_group(spark):
    rng = random.Random(0)
    line = random_text(1, 40)[:120]
    variants = [replace_random_span(line, 3, rng) for _ in range(500)]
    lines = [
        replace_random_span(variant, rng.choice([3, 4]), rng) for variant in variants
    ]
    lines.insert(50, line)
    docs = make_documents_df(spark, enumerate(lines))
    removed = removed_lines(
        remove_repeated_lines(docs, bucket_lines=1, error_rate=0.05)
    )
    assert removed == brute_force_removed_lines(docs, 2, 20, percent=5)
    assert 150 < len(removed) < 350


def test_search_inherits_session_config_without_modifying_it(spark, monkeypatch):
    conf = {"spark.sql.ansi.enabled": "true", "spark.sql.shuffle.partitions": "5"}

    def check_conf(first_occurrences_df, *args):
        assert [spark.conf.get(name) for name in conf] == ["true", "5"]
        assert [first_occurrences_df.sparkSession.conf.get(name) for name in conf] == [
            "false",
            "5",
        ]
        raise SimulatedCrash

    monkeypatch.setattr(line_dedup, "_near_repeats", check_conf)
    with settings(spark, conf), pytest.raises(SimulatedCrash):
        remove_repeated_lines(make_documents_df(spark, [(1, random_text(1, 10))]))


def test_finds_pair_when_last_intact_segment_shifts_in_either_direction(spark):
    rng, lines = random.Random(0), []
    for seed, length in enumerate([40, 64, 80, 96, 128, 160, 224, 320] * 100):
        line = edited = random_text(seed, length)[:length]
        edits = length // 20
        width = int(length / (length / 20 + 1))
        midpoints = [n // 2 * width + width // 2 for n in range(edits + 1)]
        positions = [
            length - 1 - pos if n % 2 else pos for n, pos in enumerate(midpoints)
        ]
        edit_ops = rng.choices([(1, 0), (0, 1), (1, 1)], k=2)
        for pos in sorted(rng.sample(positions, edits), reverse=True):
            inserted, deleted = edit_ops[pos < length // 2]
            edited = edited[:pos] + "#" * inserted + edited[pos + deleted :]
        lines += rng.sample([line, edited], 2)
    result = remove_repeated_lines(
        make_documents_df(spark, enumerate(lines)), error_rate=0.05
    )
    assert removed_lines(result) == [(doc_id, 0) for doc_id in range(1, len(lines), 2)]


@pytest.mark.parametrize("thinned", [False, True])
def test_segment_keys_match_within_max_shift_but_not_across_ranks(spark, thinned):
    width, budget = 19, EditBudget(2, 0.05)
    line = "".join(random.Random(0).choices(ascii_uppercase, k=1000))

    def shift_segment(direction, rank, shift):
        segment = line[::direction][rank * width : (rank + 1) * width]
        return ("-" * (rank * width - shift) + segment).ljust(len(line), "-")[
            ::direction
        ]

    cases = product((1, -1), range(25), range(25))
    in_range = [
        (direction, rank, shift) for direction, rank, shift in cases if shift <= rank
    ]
    out_of_range = list(product((1, -1), range(1, 14), (width, -width)))
    texts = [*(shift_segment(*case) for case in in_range + out_of_range), line]
    lines_df = spark.createDataFrame(
        list(enumerate(texts)), "line_id long, line string"
    )
    lines_df = edit_join.with_length_classes(
        lines_df.withColumn("length", F.length("line")), budget
    )
    index_df, probes_df = edit_join.segment_keys(
        edit_join.with_excerpts(lines_df, budget, 20), thinned
    )
    is_original = F.col("line_id") == len(texts) - 1
    matched_df = probes_df.filter(~is_original).join(
        index_df.filter(is_original), "key", "left_semi"
    )
    assert {row.line_id for row in matched_df.collect()} == set(range(len(in_range)))


def test_long_strings_sharing_only_a_prefix_skip_exact_check(spark, monkeypatch):
    monkeypatch.setattr(
        edit_join, "_within_edits", lambda *_: F.lit(None).cast("boolean")
    )
    pairs = [
        [
            f"{random_text(0, 10)} {random_text(length + side, length)}"[:length]
            for side in range(2)
        ]
        for length in range(500, 2000, 100)
    ]
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    actual = pairs_df.select(
        is_within_edit_budget(F.col("a"), F.col("b"), EditBudget(2, 0.05))
    ).collect()
    assert [row[0] for row in actual] == [False] * len(pairs)


def test_sketch_filter_allows_single_edit_at_any_position_and_length(spark):
    texts = ["aé日😀bcdefghijkl"[:length] for length in range(2, 16)]
    pairs = [
        (text, text[:pos] + "#" * inserted + text[pos + deleted :])
        for text in texts
        for pos, (inserted, deleted) in product(
            range(len(text) + 1), [(1, 0), (0, 1), (1, 1)]
        )
    ]
    rows = [(line_id, line, len(line)) for line_id, line in enumerate(sum(pairs, ()))]
    lines_df = spark.createDataFrame(rows, "line_id long, line string, length int")
    sketches_df = edit_join.parity_sketches(lines_df)
    join_condition = F.expr("a.line_id % 2 = 0 AND a.line_id + 1 = b.line_id")
    pairs_df = sketches_df.alias("a").join(sketches_df.alias("b"), join_condition)
    assert pairs_df.filter(
        edit_join.passes_sketch_filter("a", "b", F.lit(0), F.lit(1))
    ).count() == len(pairs)


def test_job_removes_line_with_changed_word(spark, tmp_path):
    line = random_text(1, 100)[:300]
    rows = [
        (1, line),
        (2, f"{line[:90]}{'#' * 15}{line[105:]}"),
        (3, "%" * 16 + line[16:]),
    ]
    make_documents_df(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert removed_lines(queries.unrepeated_lines(spark, str(tmp_path))) == [(2, 0)]


def test_job_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    docs = queries.read_corpus_table(spark, data_dir, "documents")
    expected = brute_force_removed_lines(docs, 2, 20, percent=5)
    assert (
        removed_lines(queries.unrepeated_lines(spark, data_dir)) == expected
        and expected
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_handles_edge_case_rows(spark):
    line = random_text(1, 9)
    long_line = random_text(2, 9000)
    edited = f"!{long_line[:-1]}?"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, f"{line}\n{line}"),
        (13, long_line),
        (14, edited),
    ]
    rows += [(10, f"{line}\n\n \n{line}!\n\n \n")] * 2 + [
        (11, "one\nonE\none"),
        (11, "two"),
    ]
    unchanged = [
        (n, len(t.split("\n")) if t is not None else 0, 0, [], t) for n, t in rows[:10]
    ]
    expected = unchanged + [
        (14, 1, 1, [0], ""),
        (11, 3, 2, [0, 2], "onE"),
        (11, 1, 0, [], "two"),
    ]
    expected += [(10, 7, 1, [3], f"{line}\n\n \n\n \n")] * 2
    result = remove_repeated_lines(
        with_clashing_columns(make_documents_df(spark, rows))
    )
    assert sorted_rows(result.collect()) == sorted_rows(expected)


def test_handles_empty_input(spark):
    assert remove_repeated_lines(make_documents_df(spark, [])).count() == 0
