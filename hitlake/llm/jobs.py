"""End-to-end corpus processing jobs that take ``(spark, data_dir)`` and read a directory of Parquet tables.

The input tables are ``documents(doc_id, text, lang, source, ...)``, ``labels(doc_id, toxic, ...)``,
``benchmark(item_id, text)``, ``pages(page_id, url, html)`` and ``embeddings(vec_id, embedding, ...)``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    concat_ws,
    expr,
    lit,
    sha2,
    size,
    transform,
)

from hitlake.llm.clustering import ClusterSettings, cluster_vectors
from hitlake.llm.decontamination import find_contamination
from hitlake.llm.divergence import audit_sources
from hitlake.llm.jaccard_join import jaccard_components
from hitlake.llm.language import train_language_model
from hitlake.llm.line_dedup import dedup_lines
from hitlake.llm.mixing import allocate_documents, round_robin_weights
from hitlake.llm.neighbours import nearest_neighbours
from hitlake.llm.packing import pack_documents
from hitlake.llm.secret_scan import BASE_RULES, SecretLedger
from hitlake.llm.toxicity import DEFAULT_THRESHOLD, ToxicityModel, train_toxicity_model
from hitlake.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from hitlake.llm.warc import read_warc, write_warc
from hitlake.storage.scratch import new_work_folder

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
SEQUENCE_TOKENS = 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout split, which is excluded from training and used for testing."""
    return expr("crc32(binary(string(doc_id))) % 4 <=> 2").alias("held_out")


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's finding count per base rule, a digest of those spans, and the spans from all rules."""
    ledger = SecretLedger(spark, new_work_folder(spark, "secret-ledger"))
    scanned = ledger.scan(read_table(spark, data_dir, "documents"), ["doc_id"])

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding.kind.isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings,
            lambda finding: concat_ws(":", finding.kind, finding.start, finding.end),
        )
        return array_join(spans, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scanned.select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with a model fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    prediction = train_language_model(docs.filter(~held_out())).predict(col("text"))
    predictions = docs.select("doc_id", held_out(), prediction.alias("guess"))
    return predictions.selectExpr(
        "doc_id", "held_out", "guess.lang AS lang_pred", "guess.score"
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate component, at Jaccard similarity >= 0.75 over five-word shingles."""
    return jaccard_components(read_table(spark, data_dir, "documents"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back and return each page's record metadata."""
    warc_dir = new_work_folder(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), warc_dir)
    return read_warc(spark, warc_dir).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "file"
    )


def find_benchmark_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every (document, benchmark item) pair where the document contains the item, verbatim or edited."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the URL of every page against ``URL_RULES``."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def build_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents in the training split."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return train_toxicity_model(read_table(spark, data_dir, "documents"), labels)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it reaches the rejection threshold."""
    docs = read_table(spark, data_dir, "documents")
    scored = docs.select(
        "doc_id",
        held_out(),
        build_toxicity_model(spark, data_dir).score(col("text")).alias("score"),
    )
    return scored.withColumn(
        "predicted", (col("score") >= DEFAULT_THRESHOLD).cast("int")
    )


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near-duplicate lines within and across documents, keeping the first occurrence."""
    return dedup_lines(read_table(spark, data_dir, "documents"))


def build_sequence_layout(
    docs: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = False
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences.

    ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``. ``with_ids`` adds the token ``ids`` used to build the sequences.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return pack_documents(docs, tokenizer_path, END_ID, SEQUENCE_TOKENS, with_ids)


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin-pack all documents into training sequences, using linear grouping to reduce the sequence count."""
    return build_sequence_layout(read_table(spark, data_dir, "documents"))


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each vector whose ``vec_id`` is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 20 = 0"), k=20)


EMBEDDING_CLUSTERS_SQL = """
WITH RECURSIVE components AS (
    SELECT vec_id, unnest(range(len(embedding))) AS dimension, unnest(embedding)::DOUBLE AS x FROM embeddings
), points AS (
    SELECT vec_id, dimension, TRY_CAST(floor(1024 * x) AS BIGINT) AS x FROM components
    WINDOW vector AS (PARTITION BY vec_id)
    QUALIFY count(*) OVER vector = 64 AND count_if(isfinite(components.x)) OVER vector = 64
), centroids(step, cluster, dimension, c) AS (
    SELECT 0, dense_rank() OVER (ORDER BY sha256('3:' || vec_id)) - 1 AS cluster, dimension, x FROM points
    QUALIFY cluster < 8
    UNION ALL (
        WITH distances AS (
            SELECT vec_id, cluster, sum((x - c) * (x - c)) AS distance
            FROM points JOIN centroids USING (dimension) GROUP BY ALL
        ), sums AS (
            SELECT cluster, dimension, sum(x) AS total, count(*) AS n
            FROM (SELECT vec_id, arg_min(cluster, (distance, cluster)) AS cluster FROM distances GROUP BY vec_id)
            JOIN points USING (vec_id) GROUP BY ALL
        )
        SELECT step + 1, cluster, dimension, coalesce((total - (total % n + n) % n) // n, c)
        FROM centroids LEFT JOIN sums USING (cluster, dimension) WHERE step < 10
    )
), members AS (
    SELECT vec_id, cluster::INT AS cluster, sum((x - c) * (x - c))::BIGINT AS distance,
           sha256(string_agg(c, ',' ORDER BY dimension)) AS centroid_sha256
    FROM points JOIN centroids USING (dimension) WHERE step = 10 GROUP BY vec_id, cluster
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)
SELECT vec_id, cluster, distance, (sum(distance) OVER (PARTITION BY cluster))::BIGINT AS cluster_inertia,
       (sum(distance) OVER ())::BIGINT AS inertia, centroid_sha256
FROM members
"""


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each 64-dimensional embedding to one of eight clusters, with inertia metrics and a centroid digest."""
    assignments, clusters = cluster_vectors(
        read_table(spark, data_dir, "embeddings"), ClusterSettings(dimensions=64)
    )
    digest = sha2(array_join(col("centroid").cast("array<string>"), ","), 256).alias(
        "centroid_sha256"
    )
    return assignments.join(broadcast(clusters), "cluster").select(
        *assignments.columns, "cluster_inertia", "inertia", digest
    )


SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), occurrences AS (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), vocabulary AS (
    SELECT lang, term, count(*) AS lang_count FROM occurrences GROUP BY ALL HAVING count(DISTINCT doc) >= 30
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), shares AS (
    SELECT lang, source, term, n, 1 + 1000000000::HUGEINT * (n + 5) // sum(n + 5) OVER own AS p,
           1 + 1000000000::HUGEINT * (lang_count + 5) // sum(lang_count + 5) OVER own AS q
    FROM (
        SELECT lang, source, term, lang_count, count(doc) AS n
        FROM sources JOIN vocabulary USING (lang) LEFT JOIN occurrences USING (lang, source, term) GROUP BY ALL
    ) WINDOW own AS (PARTITION BY lang, source)
), items AS (
    SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(sum(abs(x.p - y.p)), 0) AS value
    FROM sources a JOIN sources b ON a.lang = b.lang AND a.source != b.source
    LEFT JOIN shares x ON x.lang = a.lang AND x.source = a.source
    LEFT JOIN shares y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
       (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM items QUALIFY part = 'pair' OR rank <= 50
"""


def audit_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's distance to every other source and its top 50 overrepresented terms, per language."""
    pairs, terms = audit_sources(read_table(spark, data_dir, "documents"))
    combined = pairs.withColumn("part", lit("pair")).union(
        terms.withColumn("part", lit("term"))
    )
    return combined.select("lang", "source", "part", "item", "value", "rank")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count allocated to each document in a corpus-sized mix with round-robin source weights 1, 2, 3."""
    docs = read_table(spark, data_dir, "documents")
    allocations = allocate_documents(docs, round_robin_weights(docs, (1, 2, 3)))
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )
