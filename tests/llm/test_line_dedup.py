"""Test line deduplication against a brute-force pairwise comparison. All test texts are synthetic."""

import random
import re
from collections import Counter
from fractions import Fraction
from string import ascii_letters

from hitlake.llm import jobs, line_dedup, linking
from hitlake.llm.line_dedup import (
    LineSimilarity,
    dedup_lines,
    find_duplicate_lines,
    remove_duplicate_lines,
)
from hitlake.session import using_settings, wrapping_arithmetic
from tests.llm.support import (
    brute_force_components,
    make_docs_df,
    apply_random_edits,
    jaccard,
    words,
)
from tests.support.frames import assert_rows_equal, get_executed_plan, read_rows


def shingles(line: str) -> frozenset:
    return frozenset(line[i : i + 8] for i in range(max(len(line) - 7, 1)))


def brute_force_dedup(rows):
    lines = {
        (doc_id, line_no): line
        for doc_id, text in rows
        for line_no, line in enumerate(text.split("\n"))
    }
    shingle_sets = {
        key: shingles(line.strip(" \t\r"))
        for key, line in lines.items()
        if line.strip(" \t\r")
    }
    canonical_keys = brute_force_components(
        shingle_sets, lambda left, right: jaccard(left, right) >= Fraction(4, 5)
    )
    for doc_id, text in rows:
        retained_lines = [
            line
            for key, line in lines.items()
            if key[0] == doc_id and canonical_keys.get(key, key) == key
        ]
        yield doc_id, "\n".join(retained_lines), text.count("\n") + 1, text.count(
            "\n"
        ) + 1 - len(retained_lines)


def test_matches_brute_force_with_high_recall_bands(
    spark, large_scale_plans, monkeypatch
):
    monkeypatch.setattr(line_dedup, "TILE_LINES", 16)
    rng, lines = random.Random(1), ["", "  ", "ok", "ok\r", "OK"] * 5
    for length in (2, 5, 10, 20, 40, 400):
        original = words(rng, length)
        lines += [
            " ".join(apply_random_edits(rng, original, rng.randrange(2 + length // 6)))
            for _ in range(25)
        ]
    shared_prefix = words(rng, 40)
    lines += [
        " ".join(shared_prefix + words(rng, rng.randrange(3, 15))) for _ in range(80)
    ]
    rng.shuffle(lines)
    rows = [
        (500 - start, "\n".join(lines[start : start + 5]))
        for start in range(0, len(lines), 5)
    ]
    assert_rows_equal(
        dedup_lines(make_docs_df(spark, rows), LineSimilarity(bands=16, band_rows=1)),
        brute_force_dedup(rows),
    )


def test_default_bands_have_high_recall_and_no_false_positives_near_threshold(spark):
    rng = random.Random(2)
    rows = []
    expected_ids = set()
    while len(rows) < 1500:
        original = words(rng, rng.randrange(8, 80))
        lines = " ".join(original), " ".join(
            apply_random_edits(rng, original, 1 + len(original) // 12)
        )
        if 0.75 <= (similarity := jaccard(*map(shingles, lines))) <= 0.85:
            expected_ids |= {len(rows)} if similarity >= Fraction(4, 5) else set()
            rows.append((len(rows), "\n".join(lines)))
    duplicates = find_duplicate_lines(make_docs_df(spark, rows)).collect()
    assert all(
        (row.line_no, row.kept_doc_id, row.kept_line_no) == (1, row.doc_id, 0)
        for row in duplicates
    )
    assert {row.doc_id for row in duplicates} <= expected_ids
    assert len(duplicates) >= 0.98 * len(expected_ids) > 400


def test_recall_does_not_degrade_for_short_lines(spark):
    rng, num_pairs = random.Random(4), 3000
    min_recall = dict.fromkeys(
        [(11, 12), (15, 17), (23, 27), (31, 37), (34, 40)], 0.975
    ) | {(16, 17): 0.998}
    lengths = list(min_recall) * num_pairs
    lines = [
        ("".join(rng.choices(ascii_letters, k=line_len)), prefix_len)
        for prefix_len, line_len in lengths
    ]
    duplicates = find_duplicate_lines(
        make_docs_df(
            spark,
            enumerate(f"{line}\n{line[:prefix_len]}" for line, prefix_len in lines),
        )
    ).collect()
    assert all(
        (row.line_no, row.kept_doc_id, row.kept_line_no) == (1, row.doc_id, 0)
        for row in duplicates
    )
    counts = Counter(lengths[row.doc_id] for row in duplicates)
    assert all(
        counts[key] >= recall * num_pairs for key, recall in min_recall.items()
    ), counts


def test_shared_boilerplate_produces_fewer_tile_rows_than_input_lines(
    spark, monkeypatch
):
    def spy_in_tiles(*args):
        tiles_df = original_in_tiles(*args)
        tile_row_counts.append(tiles_df.count())
        return tiles_df

    rng = random.Random(5)
    tile_row_counts = []
    original_in_tiles = linking.in_tiles
    monkeypatch.setattr(linking, "in_tiles", spy_in_tiles)
    boilerplate = "This made-up notice stands at the start of every line, and only its last four words differ:"
    suffixes = [
        " ".join("".join(rng.choices(ascii_letters, k=5)) for _ in range(4))
        for _ in range(20_000)
    ]
    assert find_duplicate_lines(
        make_docs_df(spark, enumerate(f"{boilerplate} {suffix}" for suffix in suffixes))
    ).isEmpty()
    assert 0 < sum(tile_row_counts) < len(suffixes) / 2


def test_job_outputs_unique_lines_and_removes_only_exact_or_near_duplicates(
    spark, sample_dir
):
    def count_lines(rows) -> Counter:
        return Counter(
            line.strip(" \t\r")
            for row in rows
            for line in (row["text"] or "").split("\n")
            if line.strip()
        )

    before = count_lines(read_rows(sample_dir, "documents"))
    after = count_lines(jobs.remove_repeated_lines(spark, sample_dir).collect())
    assert set(after.values()) == {1} and before.total() > len(before) > len(after)
    shingle_sets = {line: shingles(line) for line in before}
    for line in sorted(before.keys() - after.keys()):
        line_shingles = shingle_sets[line]
        candidates = (
            other
            for text, other in shingle_sets.items()
            if text != line and 4 * len(line_shingles) <= 5 * len(other)
        )
        assert any(
            jaccard(line_shingles, other) >= Fraction(4, 5)
            for other in candidates
            if 4 * len(other) <= 5 * len(line_shingles)
        )


def test_minhash_signatures_with_wrapping_ints_match_reference_in_ansi_mode(spark):
    rng = random.Random(6)
    texts = [
        "".join(rng.choices(ascii_letters, k=length))
        for length in (1, 8, 30, 31, 32, 56, 500)
    ]
    lines_df = line_dedup._lines(make_docs_df(spark, enumerate(texts)))
    multipliers = (random.Random(seed).getrandbits(31) | 1 for seed in range(32))
    minhash_exprs = [
        f"array_min(transform(hashes, hash -> (hash >>> 32) * {multiplier} % {2**32}))"
        for multiplier in multipliers
    ]
    bucket_exprs = (
        f"xxhash64({band}, {', '.join(minhash_exprs[band::8])})" for band in range(8)
    )
    hashed_df = lines_df.withColumn(
        "hashes", line_dedup._shingle_hashes("line", LineSimilarity())
    )
    expected = hashed_df.selectExpr("node", "1", *bucket_exprs).collect()
    with using_settings(spark, {"spark.sql.ansi.enabled": "true"}):
        with wrapping_arithmetic(spark):
            assert (
                dict(line_dedup._hash_shingle_chunks(lines_df, 16).dtypes)["hash0"]
                == "int"
            )
            assert_rows_equal(
                line_dedup._compute_minhash_signatures(lines_df, LineSimilarity()),
                expected,
            )
        assert spark.conf.get("spark.sql.ansi.enabled") == "true"


def test_edge_cases(spark):
    long_line = " ".join(words(random.Random(3), 60_000))
    rows = [
        (1, None),
        (2, ""),
        (3, "a\n\na\n"),
        (4, "b"),
        (4, "b"),
        (None, "b\nc"),
        (5, long_line),
        (6, f"🌱{long_line}\nd"),
    ]
    expected = [
        (1, None, 0, 0),
        (2, "", 1, 0),
        (3, "a\n\n", 4, 1),
        (4, "b", 1, 0),
        (4, "b", 1, 0),
        (None, "c", 2, 1),
    ]
    expected += [(5, long_line, 1, 0), (6, "d", 2, 1), (7, "e\n", 50_001, 49_999)]
    assert_rows_equal(
        dedup_lines(make_docs_df(spark, [*rows, (7, "e\n" * 50_000)])), expected
    )
    assert_rows_equal(dedup_lines(make_docs_df(spark, [])), [])


def test_drops_only_documents_emptied_by_dedup_and_uses_no_python_udfs(
    spark, monkeypatch
):
    plans = []
    original_materialized = line_dedup.materialized
    monkeypatch.setattr(
        line_dedup,
        "materialized",
        lambda df, *args: plans.append(get_executed_plan(df))
        or original_materialized(df, *args),
    )
    docs_df = make_docs_df(
        spark, [(1, "same"), (2, "same\n "), (3, None), (4, " "), (5, "same\nown")]
    )
    deduped_df = remove_duplicate_lines(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        deduped_df.select("doc_id", "text", "row"),
        [(1, "same", "x"), (3, None, "x"), (4, " ", "x"), (5, "own", "x")],
    )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        "".join([*plans, get_executed_plan(deduped_df)]),
    )
