from tokenizers import Tokenizer

import corpus_pipeline
from tallymill.llm.packing import assemble_sequences
from tallymill.sources.scratch import materialize
from tests.llm.corpus import DOCUMENTS_SCHEMA, generate_text
from tests.llm.test_packing import brute_force_pieces, count_sequences
from tests.support import assert_same_rows, collect_rows


def test_pipeline_applies_all_stages(spark, frame, vocabulary, tmp_path):
    passage = generate_text(100, 80)
    long_text = generate_text(101, 3000)
    clean_texts = {doc_id: generate_text(doc_id, 100) for doc_id in range(10)}
    # The email address is synthetic test data.
    input_texts = clean_texts | {
        10: "12 + 34",
        11: long_text,
        12: f"{long_text} more",
        13: f"{generate_text(13, 90)}<{passage}>",
        14: f"{generate_text(14, 90)}({passage})",
        15: passage,
        16: f"{generate_text(16, 90)} made.up@mail.example.com",
    }
    rows = [
        (doc_id, text, "en", "web", len(text)) for doc_id, text in input_texts.items()
    ]
    frame(rows, DOCUMENTS_SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    expected_texts = clean_texts | {
        11: long_text,
        13: f"{generate_text(13, 90)}<>",
        14: f"{generate_text(14, 90)}()",
        16: f"{generate_text(16, 90)} [EMAIL]",
    }
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    expected_chunks = brute_force_pieces(
        expected_texts.items(), vocabulary("byte_bpe_50k.json")
    )
    assert_same_rows(packed_df.drop("ids", "sequence_id", "offset"), expected_chunks)
    assert count_sequences(packed_df) < len(expected_chunks)

    sequences = dict(
        collect_rows(assemble_sequences(packed_df).select("sequence_id", "ids"))
    )
    placements_df = packed_df.select(
        "doc_id", "piece", "sequence_id", "offset", "length"
    )
    tokens_by_doc = {doc_id: [] for doc_id in expected_texts}
    for doc_id, _, sequence_id, offset, length in sorted(collect_rows(placements_df)):
        tokens_by_doc[doc_id] += sequences[sequence_id][offset : offset + length]
    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    for doc_id, text in expected_texts.items():
        assert tokens_by_doc[doc_id] == [
            *tokenizer.encode(text, add_special_tokens=False).ids,
            2,
        ]


def test_each_stage_handles_edge_case_rows(spark, awkward, vocabulary):
    *cleaning_stages, (_, packing_stage) = corpus_pipeline.PIPELINE_STAGES
    row_counts = []
    for _, stage in cleaning_stages:
        result_df = materialize(stage(spark, awkward, ""))
        assert result_df.dtypes == awkward.dtypes
        assert result_df.filter("length(text) != n_chars").isEmpty()
        row_counts.append(result_df.count())
    assert row_counts == [14, 14, 12, 18]
    assert packing_stage(spark, awkward, "").filter("piece = 0").count() == 18


def test_empty_input(spark, no_documents, vocabulary, tmp_path):
    no_documents.write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_rows(corpus_pipeline.run(spark, str(tmp_path))) == []
