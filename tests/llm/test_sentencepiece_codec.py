"""The codec against the library itself, and its alignment against the original bytes."""

import os

import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from tests.llm.rows import ODD, documents
from tierflow.llm.sentencepiece_codec import CharacterMap, decode, encode, encode_and_check, normalize

TEXTS = [*ODD, "  two  spaces ", "▁marked▁▁ text", "tab\tand\nline", "<s> </s> <0x41>", "\U0010ffff é"]


def test_round_trip_equals_the_library(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    lib = sentencepiece.SentencePieceProcessor(model_file=model)
    rows = decode(encode(documents(spark, TEXTS), model), model).orderBy("doc_id").collect()
    assert len(rows) == len(TEXTS)
    for text, row in zip(TEXTS, rows):
        want = lib.encode(text or "", add_eos=True)
        assert row.ids == want and row.decoded == lib.decode(want) and row.items == f"n{row.doc_id}"
        assert row.ends == sorted(row.ends) and row.ends[-1] == len((text or "").encode())
    checked = encode_and_check(documents(spark, TEXTS), model).orderBy("doc_id").collect()
    assert [(r.ids, r.round_trip) for r in checked] == [(r.ids, r.decoded == (t or "")) for t, r in zip(TEXTS, rows)]


def test_pieces_cover_their_original_bytes(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    lib = sentencepiece.SentencePieceProcessor(model_file=model)
    text = "Grove▁haven  ocean"
    row = encode(documents(spark, [text]), model, end_id=False).first()
    spans = [text.encode()[a:b].decode() for a, b in zip([0, *row.ends], row.ends)]
    assert "".join(spans) == text
    assert [s.replace("▁", " ").strip() for s in spans] == [lib.id_to_piece(i).replace("▁", " ").strip() for i in row.ids]


def test_longest_prefix_rules_equal_the_library():
    lib = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc")
    spec = sentencepiece_model_pb2.ModelProto.FromString(lib.serialized_model_proto()).normalizer_spec
    rules = CharacterMap(spec.precompiled_charsmap)
    for text in ["Ｈello ① ｶﾞ é ﬁ", "  a  b ", "㍿ x", "plain", ""]:
        got, origin = normalize(text.encode(), rules, spec.add_dummy_prefix, spec.remove_extra_whitespaces)
        assert got.decode() == lib.normalize(text).replace("▁", " ")
        assert len(origin) == len(got) + 1 and list(origin) == sorted(origin)


def test_empty_table(spark):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    assert encode(documents(spark, ["x"]).where("false"), model).count() == 0
