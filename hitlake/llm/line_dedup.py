"""Corpus-wide exact and near-duplicate line removal, using only Spark built-in functions.

1. Compute a MinHash signature over the character shingles of each distinct line.
2. Generate candidates with LSH banding: lines whose signatures match on a full band. In oversized buckets caused by
   boilerplate, prefix filtering keeps only the candidates that also share one of their rarest shingles.
3. Add an edge between candidates whose exact Jaccard similarity reaches the threshold.
4. Compute connected components with a distributed union-find and keep only the first line of each component.

The texts are scanned three times. Lines are shuffled as 64-bit digests, and only candidates have their text reloaded.
"""

from __future__ import annotations

import random
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    btrim,
    col,
    collect_set,
    count,
    desc,
    encode,
    explode,
    explode_outer,
    expr,
    greatest,
    length,
    lit,
    make_valid_utf8,
    posexplode,
    row_number,
    sequence,
    split,
    struct,
    substring,
    transform,
    xxhash64,
)

from hitlake.llm.frames import aggregate_for_skew_join
from hitlake.llm.linking import (
    TILE_KEYS,
    find_connected_components,
    with_minority_weight,
)
from hitlake.operators.shaping import prevent_inlining
from hitlake.session import using_settings, wrapping_arithmetic
from hitlake.storage.folder import HadoopFolder
from hitlake.storage.scratch import materialized, temporary_folder

# Shingles hashed per row, so that they share one aggregation lookup of their line. Does not affect the signatures.
# Doubling it makes the generated hashing method too large for the JVM to JIT-compile.
SHINGLES_PER_CHUNK = 24
# Lines per block when the members of a large bucket need pairwise comparison.
TILE_LINES = 256
# Width, in 64-bit words, of the parity bitmap that prunes most of those comparisons.
BITMAP_WORDS = 32

# Hashes are high-cardinality, so Parquet dictionary encoding would be wasted work.
_HASH_WRITE_OPTIONS = {"parquet.enable.dictionary": "false"}
# Use a shuffled hash join when each partition of the lookup keys is this small, to avoid sorting all lines.
_SHUFFLED_HASH_JOIN_CONF = {
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"
}
# Odd multiples of 2 ** 31 equal 2 ** 31 modulo 2 ** 32, so this offset is preserved when a hash is multiplied by an
# odd number.
_INT32_OFFSET = 1 << 31


@dataclass(frozen=True)
class LineSimilarity:
    """Similarity threshold and MinHash LSH parameters for detecting near-duplicate lines.

    Comparison is case-sensitive and ignores leading and trailing spaces, tabs and CRs. A line shorter than
    ``shingle_chars`` is a single shingle. Characters are UTF-16 code units. A pair with similarity ``s`` is found with
    probability ``1 - (1 - s ** band_rows) ** bands``: by default 98.5% at the threshold and 99.98% at 0.9.
    """

    threshold: float = 0.8
    shingle_chars: int = 8
    bands: int = 8
    band_rows: int = 4

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as ``(numerator, denominator)``, for exact integer comparisons."""
        return Fraction(str(self.threshold)).limit_denominator().as_integer_ratio()


def dedup_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, ``n_lines`` and ``n_removed`` per row of ``docs(doc_id, text)``.

    Lines are split on LF. Each component of similar lines keeps its first line in the document with the lowest id, with
    null ids sorted last. Blank lines are always kept, and a null text stays null and has zero lines. Rows with the same
    id and text are treated as one document and get the same result. There is no limit on line length, empty input
    produces empty output, and extra columns are ignored.
    """
    return _strip_duplicate_lines(docs.select("doc_id", "text"), similarity).select(
        "row.doc_id", "text", "n_lines", "n_removed"
    )


def remove_duplicate_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Deduplicate like ``dedup_lines``, but keep all input columns and drop documents that deduplication leaves blank."""
    is_emptied = (col("n_removed") > 0) & (btrim("text", lit(" \t\r\n")) == "")
    deduplicated = _strip_duplicate_lines(docs, similarity).filter(~is_emptied)
    return deduplicated.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _strip_duplicate_lines(docs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    duplicates = find_duplicate_lines(docs, similarity)
    removals = duplicates.groupBy("doc_id", "text_digest").agg(
        collect_set("line_no").alias("removed")
    )
    hashed_docs = docs.select(
        struct("*").alias("row"), xxhash64("text").alias("digest")
    )
    joined = hashed_docs.join(
        removals, expr("digest = text_digest AND row.doc_id <=> doc_id"), "left"
    )
    remaining_text_sql = "array_join(transform(array_except(sequence(0, size(lines) - 1), removed), n -> lines[n]), '\\n')"
    return joined.select(
        "row", "removed", split("row.text", "\n").alias("lines")
    ).select(
        "row",
        expr("coalesce(array_size(lines), 0) AS n_lines"),
        expr("coalesce(array_size(removed), 0) AS n_removed"),
        prevent_inlining(
            expr(f"IF(removed IS NULL, row.text, {remaining_text_sql})")
        ).alias("text"),
    )


def find_duplicate_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Return the lines that ``dedup_lines`` removes, each with the location of the line that is kept instead.

    Columns: ``doc_id``, ``text_digest``, ``line_no`` (zero-based), ``kept_doc_id`` and ``kept_line_no``.
    """
    spark, lines = docs.sparkSession, _lines(docs)
    with temporary_folder(spark, "line-dedup") as folder, using_settings(
        spark, _HASH_WRITE_OPTIONS
    ):
        with wrapping_arithmetic(spark):
            signatures = materialized(
                _compute_minhash_signatures(lines, similarity), folder
            )
        with using_settings(spark, _SHUFFLED_HASH_JOIN_CONF):
            members = materialized(_find_bucket_members(signatures, folder), folder)
            occurrences = materialized(
                _find_line_occurrences(lines, signatures, members, folder), folder
            )
        texts = materialized(
            occurrences.filter("holders > 1")
            .select("node", "line", "holders")
            .distinct(),
            folder,
        )
        bitmaps = materialized(
            _build_bitmaps(texts.filter("holders > 2"), similarity), folder
        )
        non_leaders = members.filter("node != leader")
        components = find_connected_components(
            non_leaders.select("node", "leader"),
            non_leaders.filter("holders > 2").select(
                "group", "node", lit(1).alias("weight")
            ),
            partial(
                _verify_leader_pairs,
                texts=texts,
                bitmaps=bitmaps,
                similarity=similarity,
            ),
            partial(_verify_tiles, texts=texts, bitmaps=bitmaps, similarity=similarity),
            TILE_LINES,
            folder,
            partial(
                _group_by_rarest_shingles,
                texts=texts,
                similarity=similarity,
                folder=folder,
            ),
        )
        return materialized(_select_later_occurrences(occurrences, components))


def _lines(docs: DataFrame) -> DataFrame:
    """Return each non-blank line with its location and ``node``, a content hash shared by its exact duplicates."""
    exploded = docs.select(
        "doc_id", "text", xxhash64("text").alias("text_digest")
    ).select(
        "doc_id",
        "text_digest",
        posexplode(split("text", "\n")).alias("line_no", "line"),
    )
    # Unlike ``trim``, ``btrim`` scans the whole line, so only call it when the line may need trimming.
    trim_sql = r"""IF(ascii(line) <= 32 OR endswith(line, ' ') OR endswith(line, '\t') OR endswith(line, '\r'),
                     btrim(line, ' \t\r'), line)"""
    return (
        exploded.withColumn("line", expr(trim_sql))
        .filter("line != ''")
        .withColumn("node", xxhash64("line"))
    )


def _encode_fixed_width(line: str) -> Column:
    """Encode as two bytes per character, so that slicing a shingle takes constant time regardless of line length."""
    return encode(make_valid_utf8(line), "UTF-16BE")


def _hash_shingle_chunks(lines: DataFrame, shingle_bytes: int) -> DataFrame:
    """Return one row per chunk of each line, with an unsigned 32-bit hash of every shingle in the chunk.

    ``_INT32_OFFSET`` is subtracted so that each hash fits in a signed int. The last chunk is padded by repeating the
    last shingle, which does not affect the MinHash values.
    """
    shingles = (
        f"substring(units, least(start + {2 * n}, last), {shingle_bytes})"
        for n in range(SHINGLES_PER_CHUNK)
    )
    hashes = (
        f"int((xxhash64({shingle}) >>> 32) - {_INT32_OFFSET}) AS hash{n}"
        for n, shingle in enumerate(shingles)
    )
    return (
        lines.select("node", _encode_fixed_width("line").alias("units"))
        .withColumn("last", _last_shingle_start(col("units"), shingle_bytes))
        .withColumn(
            "start", expr(f"explode_outer(sequence(1, last, {2 * SHINGLES_PER_CHUNK}))")
        )
        .selectExpr("node", "start", *hashes)
    )


def _compute_minhash_signatures(
    lines: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return each distinct line's occurrence count (``copies``), followed by its LSH bucket in each band.

    Each signature row permutes the hashes with its own odd multiplier, so rows collide independently, even for lines
    with fewer shingles than signature rows. The multiplication overflows and requires ``wrapping_arithmetic``.
    """
    num_permutations = similarity.bands * similarity.band_rows

    def compute_minhash(seed: int) -> Column:
        multiplier = random.Random(seed).getrandbits(31) | 1
        permuted_hashes = (f"hash{n} * {multiplier}" for n in range(SHINGLES_PER_CHUNK))
        return expr(f"min(least({', '.join(permuted_hashes)})) + {_INT32_OFFSET}")

    hashes = _hash_shingle_chunks(lines, 2 * similarity.shingle_chars)
    minhash_cols = [f"minimum{i}" for i in range(num_permutations)]
    signatures = hashes.groupBy("node").agg(
        expr("count(*) FILTER (WHERE start = 1) AS copies"),
        *(compute_minhash(i).alias(name) for i, name in enumerate(minhash_cols)),
    )
    buckets = (
        xxhash64(lit(band), *minhash_cols[band :: similarity.bands])
        for band in range(similarity.bands)
    )
    return signatures.select(
        "node",
        "copies",
        *(bucket.alias(f"bucket{band}") for band, bucket in enumerate(buckets)),
    )


def _find_bucket_members(signatures: DataFrame, folder: HadoopFolder) -> DataFrame:
    """Return the members of every LSH bucket with more than one distinct line. ``holders`` is the bucket size.

    The most frequent line is the bucket's ``leader``, since it is the most likely original.
    """
    entries = signatures.select(
        "node", "copies", explode(array(*signatures.columns[2:])).alias("group")
    )
    candidate_buckets = materialized(
        entries.groupBy("group").agg(count("*").alias("holders")).filter("holders > 1"),
        folder,
    )
    members = materialized(entries.join(candidate_buckets, "group"), folder)
    leaders = aggregate_for_skew_join(
        members, ["group"], expr("max(struct(copies, node)).node AS leader")
    )
    return members.join(leaders, "group").drop("copies")


def _find_line_occurrences(
    lines: DataFrame, signatures: DataFrame, members: DataFrame, folder: HadoopFolder
) -> DataFrame:
    """Return every occurrence of the lines that have exact duplicates or LSH candidates.

    Lines with candidates also include their text and the size of their largest bucket (``holders``).
    """
    exact_duplicates = signatures.filter("copies > 1").selectExpr(
        "node", "1 AS holders"
    )
    lookup_keys = (
        exact_duplicates.union(members.select("node", "holders"))
        .groupBy("node")
        .agg(F.max("holders").alias("holders"))
    )
    occurrences = lines.join(materialized(lookup_keys, folder), "node")
    return occurrences.withColumn("line", expr("IF(holders > 1, line, NULL)"))


def _group_by_rarest_shingles(
    nodes: DataFrame, texts: DataFrame, similarity: LineSimilarity, folder: HadoopFolder
) -> DataFrame:
    """Group lines by each of their rarest shingles (prefix filtering). Any two similar lines share at least one group.

    With shingles sorted rarest first, those before the first shared shingle occur in only one of the two lines. The
    threshold bounds their number, more tightly for the smaller line, which is therefore the probe side (Xiao et al.,
    "Efficient Similarity Joins for Near Duplicate Detection", 2008). Boilerplate shingles are the most frequent, so
    they fall outside the prefix.
    """
    numerator, denominator = similarity.ratio
    distinct_shingles = prevent_inlining(
        array_distinct(_shingle_hashes("line", similarity))
    )
    shingle_sets = nodes.join(texts, "node").withColumn("shingles", distinct_shingles)
    entries = shingle_sets.selectExpr(
        *nodes.columns, "bigint(size(shingles)) AS size", "explode(shingles) AS group"
    )
    shared_shingles = aggregate_for_skew_join(
        entries, ["group"], count("*").alias("lines")
    ).filter("lines > 1")
    frequency_window = Window.partitionBy("node").orderBy(desc("lines"), "group")
    ranked = entries.join(shared_shingles, "group").withColumn(
        "rarer", col("size") - row_number().over(frequency_window)
    )
    prefixes = ranked.filter(
        f"rarer * {denominator} <= size * {denominator - numerator}"
    ).selectExpr(
        "group",
        *nodes.columns,
        f"rarer * {denominator + numerator} <= size * {denominator - numerator} AS may_be_smaller",
    )
    members = materialized(with_minority_weight(materialized(prefixes, folder)), folder)
    # Probing with the members outside the largest component is equally exact, and cheaper when near duplicates are
    # already merged.
    probe_weights = aggregate_for_skew_join(
        members, ["group"], expr("sum(IF(may_be_smaller, weight, 0)) AS smaller")
    )
    is_probe = expr("IF(smaller < strays, may_be_smaller, seeks) AS seeks")
    return materialized(
        members.join(probe_weights, "group").select("group", *nodes.columns, is_probe),
        folder,
    )


def _build_bitmaps(texts: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Compute the shingle set ``size`` and parity bitmap words for lines that may need many comparisons.

    Each shingle flips one bit, so the Hamming distance between two bitmaps is a lower bound on the size of the
    symmetric difference of their shingle sets.
    """
    shingles = texts.select(
        "node",
        explode_outer(array_distinct(_shingle_hashes("line", similarity))).alias(
            "shingle"
        ),
    )
    bits = shingles.selectExpr(
        "node",
        f"pmod(shingle >> 6, {BITMAP_WORDS}) AS word",
        "shiftleft(1L, int(shingle & 63)) AS bit",
    )
    words = (
        expr(f"coalesce(bit_xor(bit) FILTER (WHERE word = {n}), 0) AS word{n}")
        for n in range(BITMAP_WORDS)
    )
    return bits.groupBy("node").agg(count("*").alias("size"), *words)


def _last_shingle_start(encoded: Column, shingle_bytes: int) -> Column:
    return greatest(length(encoded) - (shingle_bytes - 1), lit(1))


def _shingle_hashes(line: str, similarity: LineSimilarity) -> Column:
    shingle_bytes = 2 * similarity.shingle_chars

    def hash_shingles(encoded: Column) -> Column:
        starts = sequence(lit(1), _last_shingle_start(encoded, shingle_bytes), lit(2))
        return transform(
            starts, lambda start: xxhash64(substring(encoded, start, shingle_bytes))
        )

    # Bind the bytes to a lambda variable, because a binary column would be copied again for every shingle.
    return transform(array(_encode_fixed_width(line)), hash_shingles)[0]


def _bitmap_filter_sql(similarity: LineSimilarity) -> str:
    """Build a SQL predicate that prunes dissimilar lines ``a`` and ``b`` by size and bitmap, cheapest check first."""
    numerator, denominator = similarity.ratio
    max_distance = (
        f"(a.size + b.size) * {denominator - numerator} DIV {denominator + numerator}"
    )
    distances = [f"bit_count(a.word{n} ^ b.word{n})" for n in range(BITMAP_WORDS)]
    lower_bounds = [
        "abs(a.size - b.size)",
        " + ".join(distances[::2]),
        " + ".join(distances),
    ]
    return " AND ".join(f"{bound} <= {max_distance}" for bound in lower_bounds)


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return the pairs of lines whose exact Jaccard similarity reaches the threshold."""
    (numerator, denominator), lines = similarity.ratio, texts.select("node", "line")
    line_pairs = (
        pairs.toDF("a", "b")
        .join(lines.toDF("a", "x"), "a")
        .join(lines.toDF("b", "y"), "b")
    )
    shingled = line_pairs.select(
        "a",
        "b",
        _shingle_hashes("x", similarity).alias("x"),
        _shingle_hashes("y", similarity).alias("y"),
    )
    overlaps = shingled.withColumn(
        "common", expr("bigint(size(array_intersect(x, y)))")
    )
    # The first size is an upper bound that counts duplicate shingles. If it passes, the exact union is not computed.
    union_sizes = ("size(x) + size(y) - common", "size(array_union(x, y))")
    is_similar = expr(
        " OR ".join(
            f"{denominator} * common >= {numerator}L * ({union_size})"
            for union_size in union_sizes
        )
    )
    return (
        overlaps.select("a", "b", prevent_inlining(is_similar).alias("similar"))
        .filter("similar")
        .drop("similar")
    )


def _verify_leader_pairs(
    pairs: DataFrame, texts: DataFrame, bitmaps: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    with_bitmaps = pairs.toDF("one", "other").join(
        bitmaps.alias("a"), expr("one = a.node"), "left"
    )
    with_bitmaps = with_bitmaps.join(bitmaps.alias("b"), expr("other = b.node"), "left")
    candidates = with_bitmaps.filter(f"({_bitmap_filter_sql(similarity)}) IS NOT FALSE")
    return _verify_pairs(candidates.select("one", "other"), texts, similarity)


def _verify_tiles(
    tiles: DataFrame, texts: DataFrame, bitmaps: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Return the verified edges between each tile's two blocks. The join condition applies the bitmap filter."""
    with_bitmaps = tiles.join(bitmaps, "node")
    join_conditions = [
        *(f"a.{key} = b.{key}" for key in TILE_KEYS),
        "a.root != b.root AND (a.block < b.block OR a.node < b.node)",
        _bitmap_filter_sql(similarity),
    ]
    low = with_bitmaps.filter("block = low_block").alias("a")
    high = with_bitmaps.filter("block = high_block").alias("b")
    pairs = low.join(high.hint("merge"), expr(" AND ".join(join_conditions)))
    distinct_pairs = pairs.selectExpr(
        "least(a.node, b.node)", "greatest(a.node, b.node)"
    ).distinct()
    return _verify_pairs(distinct_pairs, texts, similarity)


def _select_later_occurrences(
    occurrences: DataFrame, components: DataFrame
) -> DataFrame:
    with_roots = occurrences.join(components, "node", "left").selectExpr(
        "coalesce(root, node) AS root",
        "struct(doc_id IS NULL AS unnamed, doc_id, text_digest, line_no) AS place",
    )
    duplicates = with_roots.join(
        aggregate_for_skew_join(with_roots, ["root"], F.min("place").alias("kept")),
        "root",
    ).filter("place != kept")
    return duplicates.selectExpr(
        "place.doc_id",
        "place.text_digest",
        "place.line_no",
        "kept.doc_id AS kept_doc_id",
        "kept.line_no AS kept_line_no",
    )
