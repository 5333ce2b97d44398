"""Test that each corpus pipeline stage transforms the output of the previous stage."""

from collections import Counter
from hashlib import sha256

from pyspark.sql import functions as F

import corpus_pipeline
from shelfcast.llm.bpe import decode_token_ids
from shelfcast.llm.byte_vocabulary import ByteVocabulary
from shelfcast.llm.frames import materialise
from shelfcast.llm.queries import RANK_FILE, tokenizer_file
from tests.llm.support import words
from tests.support import frame, collect_sorted_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_each_stage_transforms_its_input(spark):
    clean_texts = {id_: " ".join(words(60, id_)) for id_ in range(60)}
    rows = [
        (id_, f"Menu\n{clean_texts[id_]}", "xx", "a" if id_ < 30 else None, 0)
        for id_ in clean_texts
    ]
    rows += [
        rows[7],
        (100, clean_texts[3] + " end", None, None, None),
        (101, clean_texts[40], "xx", "a", 0),
    ]
    rows += [
        (102, None, "xx", "a", 0),
        (103, "", None, "a", 0),
        (104, "12 34", "xx", "a", 5),
    ]
    rows += [(None, "no id", "xx", "a", 5)]
    extra_cols = {
        name: F.lit(1)
        for name in ("score", "dropped_lines", "class_id", "place", "n_tokens")
    }
    results = [frame(spark, DOCUMENTS_SCHEMA, rows).withColumns(extra_cols)]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialise(stage(spark, results[-1], ""), name))
    docs_df, filtered_df, cleaned_df, deduplicated_df, mixed_df, encoded_df = results
    assert all(df.columns == docs_df.columns for df in results[:-1])

    assert collect_sorted_rows(docs_df.exceptAll(filtered_df), "doc_id") == [
        (102,),
        (103,),
        (104,),
    ]
    assert cleaned_df.count() == filtered_df.count()
    assert cleaned_df.filter("text LIKE '%Menu%' OR n_chars != length(text)").isEmpty()
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, "no id"),
        *clean_texts.items(),
    ]
    counts_by_id = Counter(row.doc_id for row in mixed_df.collect())
    assert counts_by_id == {id_: 2 if id_ < 30 else 1 for id_ in clean_texts}
    vocabulary = ByteVocabulary.from_rank_file(tokenizer_file(RANK_FILE))
    decoded_df = encoded_df.select(
        "doc_id", decode_token_ids(F.col("token_ids"), vocabulary).cast("string")
    )
    assert collect_sorted_rows(decoded_df) == collect_sorted_rows(
        mixed_df, "doc_id", "text"
    )


def test_encode_tokens_round_trips_text(spark):
    long_text = " ".join(f"wörd{i}" for i in range(10_000))
    rows = [
        (1, "Grüße, 世界 🙂\r\n"),
        (2, ""),
        (3, None),
        (None, "no id"),
        (4, long_text),
        (4, long_text),
    ]
    docs_df = frame(spark, "doc_id bigint, text string", rows)
    encoded_df = corpus_pipeline.encode_tokens(spark, docs_df, "")
    expected = [(id_, sha256((text or "").encode()).hexdigest()) for id_, text in rows]
    assert Counter(
        collect_sorted_rows(encoded_df, "doc_id", "decoded_sha256")
    ) == Counter(expected)


def test_empty_input_returns_no_rows(spark, tmp_path):
    frame(spark, DOCUMENTS_SCHEMA, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert result_df.columns == ["doc_id", "token_ids", "n_tokens", "decoded_sha256"]
    assert result_df.isEmpty()
