"""Pipeline that converts raw documents into the token ids of a training mix.

    language filtering -> boilerplate removal -> near deduplication -> source mixing -> tokenisation

Each stage takes a session, the previous stage's output, and the data directory. All but the last
preserve their input columns, including any extra ones. Every stage accepts an empty DataFrame.
See the operators' docstrings for the full rules.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.batches import set_default_batch_size
from shelfcast.llm.boilerplate import drop_boilerplate
from shelfcast.llm.bpe import encode_texts
from shelfcast.llm.byte_vocabulary import ByteVocabulary
from shelfcast.llm.frames import unique_column_name, materialise
from shelfcast.llm.jaccard_join import JaccardJoin
from shelfcast.llm.language import fit_language_model, filter_by_language
from shelfcast.llm.mixing import Mixture, assign_cyclic_weights
from shelfcast.llm.queries import (
    RANK_FILE,
    SOURCE_WEIGHTS,
    read_documents,
    tokenizer_file,
)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose dominant language occurs among the labelled documents.

    Unlabelled documents can pass the filter. Texts that are null or contain no letters are dropped,
    and the result is empty if no document is labelled. Duplicate rows are classified identically.
    """
    set_default_batch_size(spark)
    return filter_by_language(docs, fit_language_model(docs))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated across many documents of a source, and recompute ``n_chars``.

    No rows are dropped. Documents left without words are excluded later, during source mixing.
    """
    count_column = unique_column_name(docs, "dropped_lines")
    cleaned = drop_boilerplate(docs, host="source", count_column=count_column).drop(
        count_column
    )
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the lowest id per group.

    Rows with a null id or no words are retained.
    """
    set_default_batch_size(spark)
    return JaccardJoin(docs).deduplicated()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to each source's target weight, in shuffled order.

    A document sampled twice yields two rows with the same id. Rows with a null id or no words are
    dropped. A null source is treated as its own source.
    """
    return Mixture(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).documents()


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and ``decoded_sha256`` for every row.

    The digest covers the decoded bytes, so it can be compared with that of the original text.
    A null text has no tokens and decodes to an empty string.
    """
    set_default_batch_size(spark)
    vocabulary = ByteVocabulary.from_rank_file(tokenizer_file(RANK_FILE))
    encoded = encode_texts(docs, vocabulary, round_trip=True)
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", "token_ids", n_tokens, "decoded_sha256")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("near_duplicates", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each stage's output."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs
