"""Predefined corpus jobs. Each takes a SparkSession and a directory of Parquet tables.

``documents`` has doc_id, text, lang and source; ``pages`` has page_id, url and html; ``embeddings``
has vec_id and embedding.
"""

import hashlib
import os
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import bpe, warc
from shelfcast.llm.batches import set_default_batch_size
from shelfcast.llm.boilerplate import drop_boilerplate
from shelfcast.llm.byte_vocabulary import ByteVocabulary
from shelfcast.llm.exact_dedup import assign_duplicate_groups, normalise_text
from shelfcast.llm.frames import deduplicate_by_id
from shelfcast.llm.jaccard_join import JaccardJoin
from shelfcast.llm.language import fit_language_model, identify_languages
from shelfcast.llm.mixing import Mixture, assign_cyclic_weights
from shelfcast.llm.neighbours import VectorIndex
from shelfcast.llm.token_counts import UnigramVocabulary, count_tokens
from shelfcast.sources.parquet import read_table
from shelfcast.sources.workspace import new_scratch_path

RANK_FILE = "byte_bpe_50k.tiktoken"
PIECE_FILE = "piece_bpe_32k.model"

# Mixture weights, assigned cyclically to the sources in name order.
SOURCE_WEIGHTS = (3, 1, 2)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table from ``data_dir``."""
    return read_table(
        spark, f"{data_dir}/documents.parquet", "documents", ("doc_id", "text")
    )


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return os.path.join(folder, name)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of direct matches."""
    return JaccardJoin(read_documents(spark, data_dir)).classes()


def archive_round_trip(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, read them back, and return the page index."""
    pages = read_table(
        spark, f"{data_dir}/pages.parquet", "pages", ("page_id", "url", "html")
    )
    archive_dir = archive_dir or new_scratch_path(spark, "archives")
    warc.write_archives(pages, archive_dir)
    return warc.build_page_index(warc.read_archives(spark, archive_dir, payloads=False))


def source_mix(
    spark: SparkSession, data_dir: str, weights: Sequence[float] = SOURCE_WEIGHTS
) -> DataFrame:
    """Return the number of words each document contributes to a mixture 1.5x the corpus size."""
    docs = read_documents(spark, data_dir)
    return Mixture(docs, assign_cyclic_weights(docs, weights)).usage()


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 20, every: int = 20
) -> DataFrame:
    """Find the top ``k`` inner-product neighbours of vectors whose id is divisible by ``every``."""
    path = f"{data_dir}/embeddings.parquet"
    vectors = read_table(spark, path, "embeddings", ("vec_id", "embedding"))
    return VectorIndex(vectors).search(vectors.filter(F.col("vec_id") % every == 0), k)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The third flagged ``held_out`` is not used for training."""
    docs = read_documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit_language_model(docs.filter(~held_out))
    predictions = identify_languages(docs, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that differ only in whitespace, and add each document's content hash."""
    docs = deduplicate_by_id(read_documents(spark, data_dir), "doc_id")
    digests = docs.select(
        "doc_id", F.sha2(normalise_text(F.col("text")), 256).alias("text_sha256")
    )
    return assign_duplicate_groups(docs).join(digests, "doc_id")


def _sha256(values: Column) -> Column:
    """Compute the SHA-256 of bytes or uint32 token ids in the worker that decodes them."""

    @F.arrow_udf("string")
    def sha256(values: pa.Array) -> pa.Array:
        if pa.types.is_list(values.type):
            payloads = (
                token_ids.values.to_numpy().astype("<u4") for token_ids in values
            )
        else:
            payloads = (value.as_py() for value in values)
        return pa.array(
            [hashlib.sha256(payload).hexdigest() for payload in payloads], pa.string()
        )

    return sha256(values)


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as byte-level BPE ids, decode them, and return the digests of both."""
    set_default_batch_size(spark)
    vocabulary = ByteVocabulary.from_rank_file(tokenizer_file(RANK_FILE, tokenizer_dir))
    token_ids = F.col("token_ids")
    return bpe.encode_texts(read_documents(spark, data_dir), vocabulary).select(
        "doc_id",
        F.size(token_ids).cast("long").alias("n_tokens"),
        _sha256(token_ids).alias("ids_sha256"),
        _sha256(bpe.decode_token_ids(token_ids, vocabulary)).alias("decoded_sha256"),
    )


def without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines that are repeated in over 1% of a source's distinct texts."""
    cleaned = drop_boilerplate(read_documents(spark, data_dir), host="source")
    return cleaned.select("doc_id", "source", "text", "dropped_lines")


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document's most likely unigram segmentation."""
    vocabulary = UnigramVocabulary.from_sentencepiece(
        tokenizer_file(PIECE_FILE, tokenizer_dir)
    )
    return count_tokens(read_documents(spark, data_dir), vocabulary).select(
        "doc_id", "n_tokens"
    )
