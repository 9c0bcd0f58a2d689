"""Corpus operators with production settings, each exposed as a function of a SparkSession and a data directory.

The directory holds the tables in ``SCHEMAS`` as ``<name>.parquet``. Models are trained on a subset of documents
selected by id, and the results flag the rest as ``held_out`` so that model quality can be evaluated.
"""

import os
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    crc32,
    expr,
    floor,
    lit,
    regexp_count,
    transform,
    zeroifnull,
)

from ledgersieve.llm.approximation_files import ApproximationFile
from ledgersieve.llm.arrays import NON_WHITESPACE_PATTERN
from ledgersieve.llm.flow import Source
from ledgersieve.llm.language_id import fit_language_model, identify_languages
from ledgersieve.llm.license_templates import BASE_PHRASES
from ledgersieve.llm.licenses import scan_licenses
from ledgersieve.llm.minhash import MinHash
from ledgersieve.llm.mixing import (
    compute_capped_targets,
    mix_sources,
    compute_source_sizes,
    collect_pattern_stats,
)
from ledgersieve.llm.near_duplicates import find_near_duplicates
from ledgersieve.llm.packing import pack_documents
from ledgersieve.llm.permutation_index import PermutationIndex
from ledgersieve.llm.pseudonyms import pseudonymize
from ledgersieve.llm.toxicity import fit_toxicity, score_toxicity
from ledgersieve.llm.vectors import filter_valid_vectors
from ledgersieve.operators.skew import ensure_min_parallelism
from ledgersieve.operators.staging import create_local_table, stage

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SIZE = 1.5
MAX_EPOCHS = 2

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

# Spark redacts this value in its logs because the config key contains "secret".
SECRET_SETTING = "spark.ledgersieve.pseudonyms.secret"
_DEMO_SECRET = "for trials only"

_QUERY_FILTER = "id % 100 = 0"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its stored schema, partitioned for processing that is more expensive than the scan."""
    table = spark.read.parquet(f"{data_dir}/{name}.parquet")
    return ensure_min_parallelism(table, SCHEMAS[name].split()[0])


def _is_in_fold(fold_count: int, fold: int) -> Column:
    return crc32(col("doc_id").cast("string")) % fold_count == fold


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on the labels of 80% of the documents and score every document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_in_fold(5, 0)
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").where(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.eqNullSafe(True).alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
        F.size("clauses").alias("n_clauses"),
        "evidence",
    )


def with_mix_columns(docs: DataFrame) -> DataFrame:
    """Add the columns required for source mixing: ``size`` (the word count) and ``sources``."""
    word_count = zeroifnull(regexp_count("text", lit(f"{NON_WHITESPACE_PATTERN}+")))
    return docs.withColumns(
        {"size": word_count.cast("bigint"), "sources": array("source")}
    )


def compute_source_targets(sizes: dict[Source, int]) -> dict[Source, float]:
    """Compute per-source targets for a mix of ``MIX_SIZE`` times the corpus, cycling through ``SOURCE_WEIGHTS``."""
    return compute_capped_targets(
        sizes,
        dict(zip(sizes, cycle(SOURCE_WEIGHTS))),
        MIX_SIZE * sum(sizes.values()),
        MAX_EPOCHS,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for the mix, with its source's size and target."""
    docs = with_mix_columns(read_corpus_table(spark, data_dir, "documents"))
    docs = stage(docs.select("doc_id", "size", "sources"))
    pattern_stats = collect_pattern_stats(docs)
    sizes = compute_source_sizes(pattern_stats)
    targets = compute_source_targets(sizes)
    rows = [
        {"source": source, "source_size": size, "target": targets[source]}
        for source, size in sizes.items()
    ]
    sources = broadcast(
        create_local_table(
            spark, rows, "source string, source_size bigint, target double"
        )
    )
    return (
        mix_sources(docs, pattern_stats, targets, max_epochs=MAX_EPOCHS)
        .join(sources, expr("sources[0] <=> source"))
        .selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * size(taken_for) AS taken",
            "source",
        )
    )


def _read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 10 approximate neighbours of every 100th embedding with a permutation index, excluding zero vectors."""
    vectors = stage(
        _read_embeddings(spark, data_dir).where("exists(vector, x -> x != 0)")
    )
    return (
        PermutationIndex.build(vectors)
        .search(vectors.where(_QUERY_FILTER))
        .withColumnRenamed("id", "vec_id")
    )


HIGHEST_INNER_PRODUCTS_SQL = """
    WITH vectors AS (
        SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
        FROM embeddings
        WHERE vec_id IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
    ), scores AS (
        SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
        FROM vectors q JOIN vectors v ON q.vec_id != v.vec_id
        WHERE q.vec_id % 100 = 0
    )
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
    FROM scores
    QUALIFY rank <= 10
"""


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 10 inner products for every 100th embedding, quantizing components to units of 1/1024."""
    quantized = transform("vector", lambda x: floor(1024 * x))
    vectors = stage(_read_embeddings(spark, data_dir).withColumn("vector", quantized))
    return (
        ApproximationFile.build(vectors)
        .search(vectors.where(_QUERY_FILTER))
        .withColumnRenamed("id", "vec_id")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans with a model trained on 75% of the documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_in_fold(4, 2)
    predictions = identify_languages(docs, fit_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id",
        held_out.eqNullSafe(True).alias("held_out"),
        "lang_pred",
        "score",
        "spans",
    )


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents and add a CRC32 of each chunk's ids. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return pack_documents(docs, tokenizer_file, end_id=END_OF_DOCUMENT).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk after packing into 2048-token sequences."""
    return pack_with_checksums(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def get_pseudonym_secret(spark: SparkSession) -> str:
    """Return the value of ``SECRET_SETTING``. The default secret is public, so anyone can reverse its pseudonyms."""
    return spark.conf.get(SECRET_SETTING, _DEMO_SECRET)


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII pseudonymized, along with the pseudonym spans."""
    docs = pseudonymize(
        read_corpus_table(spark, data_dir, "documents"), get_pseudonym_secret(spark)
    )
    return docs.selectExpr("doc_id", "text", "bigint(size(pii)) AS n_pii", "pii")


NEAR_DUPLICATE_COMPONENTS_SQL = r"""
    WITH RECURSIVE texts AS (
        SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS lowered,
               regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') AS words
        FROM documents
    ), places AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place, len(words) AS n_words FROM texts
    ), shingles AS (
        SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w) AS shingle
        FROM places
        WINDOW w AS (PARTITION BY doc_id ORDER BY place)
        QUALIFY place <= greatest(n_words - 2, 1)
    ), sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
    ), common AS (
        SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
        FROM shingles x JOIN shingles y ON x.shingle = y.shingle AND x.doc_id != y.doc_id
        GROUP BY ALL
    ), links AS MATERIALIZED (
        SELECT a, b
        FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
        WHERE 100 * n >= 85 * (x.n_shingles + y.n_shingles - n)
    ), reachable(doc_id, other) AS (
        SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, b FROM reachable JOIN links ON other = a
    )
    SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
    FROM sizes JOIN reachable USING (doc_id)
    GROUP BY doc_id, n_shingles
"""


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs with 3-word shingle Jaccard similarity >= 0.85."""
    docs = read_corpus_table(spark, data_dir, "documents")
    components = find_near_duplicates(docs, MinHash(shingle_words=3, threshold=0.85))
    return components.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document names or quotes, and the positions where the three base phrases match."""
    scanned = scan_licenses(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"),
        keep_text=False,
    )
    base_matches = F.filter(
        "licenses", lambda match: match["template"] < len(BASE_PHRASES)
    )
    return scanned.withColumn("base", base_matches).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "bigint(array_min(base.first_word)) AS first_word",
        "bigint(array_max(base.first_word)) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(array_sort(array_distinct(licenses.label)), ',') AS labels",
        "coalesce(array_max(licenses.similarity), 0D) AS score",
    )
