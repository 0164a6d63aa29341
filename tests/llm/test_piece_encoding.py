import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

from fleetmart.errors import ValidationError
from fleetmart.llm import queries
from fleetmart.llm.piece_encoding import PieceModel, decode_pieces, encode_pieces
from fleetmart.sources.relations import create_small_dataframe
from tests.comparison import collect_row_counts
from tests.llm.corpus import make_documents_df, sha256, with_conflicting_columns


@pytest.fixture(scope="module")
def library(tokenizer_dir) -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=str(tokenizer_dir / queries.PIECE_TOKENIZER)
    )


def test_query_matches_sentencepiece_on_edge_cases(spark, corpus, corpus_dir, library):
    encoded = [
        (row["doc_id"], library.encode(row["text"] or "", add_eos=True))
        for row in corpus
    ]
    assert collect_row_counts(queries.piece_round_trips(spark, corpus_dir)) == Counter(
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(library.decode(ids)))
        for doc_id, ids in encoded
    )


@pytest.mark.parametrize("table_bytes", [0, 300, 1 << 20])
def test_token_ids_are_independent_of_lookup_table_size(spark, library, table_bytes):
    rng = random.Random(0)
    fragments = [
        *"   ▁\n\t\rab.é日😀\xa0\x00 \ufffd\u0301",
        " " * 17,
        "the",
        "<s>",
        "</s>",
        "<unk>",
        "<0x41>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(2000)]
    model = queries.load_piece_model()
    input_df = with_conflicting_columns(
        make_documents_df(spark, enumerate(texts)), "ids", "decoded"
    )
    encoded_df = encode_pieces(
        input_df, model, add_begin=True, add_end=True, table_bytes=table_bytes
    )
    result = decode_pieces(encoded_df, model).orderBy("doc_id").collect()
    assert [row.ids for row in result] == library.encode(
        texts, add_bos=True, add_eos=True
    )
    assert [row.decoded for row in result] == [text.replace("▁", " ") for text in texts]


def test_handles_empty_and_null_inputs(spark):
    model = queries.load_piece_model()
    assert encode_pieces(make_documents_df(spark, []), model).collect() == []
    encoded_df = encode_pieces(
        make_documents_df(spark, [(1, None), (2, "")]), model, with_decoded=True
    )
    assert encoded_df.select("ids", "decoded").collect() == [([], "")] * 2
    token_ids_df = create_small_dataframe(
        spark, [(None,), ([],), ([None, 2],)], "ids array<int>"
    )
    assert collect_row_counts(decode_pieces(token_ids_df, model), "decoded") == {
        ("",): 3
    }


def test_rejects_model_with_pieces_spanning_whitespace(tokenizer_dir, tmp_path):
    # Patch the model so that one piece has its whitespace marker in the middle.
    patched_bytes = (
        (tokenizer_dir / queries.PIECE_TOKENIZER)
        .read_bytes()
        .replace("▁because".encode(), "be▁cause".encode())
    )
    (tmp_path / "crossing.model").write_bytes(patched_bytes)
    with pytest.raises(ValidationError, match="cross"):
        PieceModel(tmp_path / "crossing.model")
