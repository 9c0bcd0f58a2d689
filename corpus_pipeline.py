"""Pipeline that turns raw documents into packed training sequences using ``ledgersieve.llm`` operators.

Each stage takes a session, the previous stage's output, and the data directory. All stages except the
last preserve their input columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, expr, struct

from ledgersieve.llm import queries
from ledgersieve.llm.language_id import fit_language_model, identify_languages
from ledgersieve.llm.mixing import (
    mix_sources,
    compute_source_sizes,
    collect_pattern_stats,
)
from ledgersieve.llm.near_duplicates import drop_near_duplicates
from ledgersieve.llm.pseudonyms import pseudonymize
from ledgersieve.operators.staging import stage

MIN_LANGUAGE_SHARE = 0.5


def _wrap_row_in_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the full row as a ``row`` struct, avoiding collisions with columns operators add."""
    return docs.select(struct("*").alias("row"), *columns)


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents with at least half of their words in one language, and fill null ``lang`` values.

    Documents whose text is null or has no letters are dropped. The model is fitted on labelled documents;
    if there are none, all documents are dropped. Duplicate rows are kept or dropped together.
    """
    labelled = identify_languages(
        _wrap_row_in_struct(docs, "text"), fit_language_model(docs)
    )
    row = col("row").withField("lang", coalesce("row.lang", "lang_pred"))
    return (
        labelled.where(col("score") >= MIN_LANGUAGE_SHARE)
        .select(row.alias("row"))
        .select("row.*")
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents that share 80% of their five-word shingles and keep the smallest id per cluster.

    Null ids sort last, texts without words match no other document, and duplicate rows are kept once.
    """
    return drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with pseudonyms. No rows are dropped, and rows without detected PII are unchanged."""
    pseudonymized = pseudonymize(
        _wrap_row_in_struct(docs, "text"), queries.get_pseudonym_secret(spark)
    )
    n_chars = expr("IF(size(pii) > 0, length(text), row.n_chars)")
    row = col("row").withField("text", col("text")).withField("n_chars", n_chars)
    return pseudonymized.select(row.alias("row")).select("row.*")


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample to the target source weights. Each document appears zero to two times, with its original id.

    Null is treated as a distinct source, texts without words are dropped, and duplicate rows count separately.
    """
    mix_input = queries.with_mix_columns(
        _wrap_row_in_struct(docs, "doc_id", "text", "source")
    ).drop("text", "source")
    stats = collect_pattern_stats(mix_input)
    mixed = mix_sources(
        mix_input,
        stats,
        queries.compute_source_targets(compute_source_sizes(stats)),
        max_epochs=queries.MAX_EPOCHS,
    )
    return mixed.select("row", explode("taken_for")).select("row.*")


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows, including duplicates, into segments with their ids. Null text counts as empty."""
    return queries.pack_with_checksums(docs)


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_dedup", keep_one_of_near_duplicates),
    ("pii", replace_personal_data),
    ("mixing", mix_to_target_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared directory."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir))
    return docs
