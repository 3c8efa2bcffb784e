"""SentencePiece encoding by prefixes against the library's own encoder."""

import hashlib
import os
import random

from sentencepiece import SentencePieceProcessor

from trawl.llm import piece_bpe

ODD_TEXTS = [None, "", " ", "   a  b ", "\n\n", "▁", "é🙂\u0000x", "<s> <0x41> </s>", "a" * 70, "=" * 100 + " " * 40 + "x", "same", "same", "w " * 50_000]


def model():
    return piece_bpe.read_model(os.path.join(os.environ["TOKENIZER_DIR"], piece_bpe.MODEL_FILE))


def test_prefix_tables_on_random_texts():
    library = SentencePieceProcessor(model_proto=model())
    encoder, r = piece_bpe.PrefixEncoder(piece_bpe.PieceVocabulary(library)), random.Random(1)
    pieces = [p.replace("▁", " ") for p in encoder.vocabulary.ids]
    characters = lambda: chr(r.choice([32, 10, r.randrange(1, 0xD7FF), 0x1F600 + r.randrange(80), 97 + r.randrange(26)]))
    for i in range(6000):
        text = "".join([r.choice(pieces), r.choice("ab cdeth ins"), characters()][i % 3] for _ in range(20)) + r.choice(" aei.-=0") * r.randrange(40)
        assert encoder.encode(library.normalize(text)).tolist() == library.encode(text), text


def test_later_tasks_of_a_process_keep_the_encoder(spark):
    shared = spark.sparkContext.broadcast({"model": model()})
    encoder = piece_bpe.encoder_of(shared)
    encoder.encode("▁remembered")
    assert piece_bpe.encoder_of(shared) is encoder and "▁remembered" in encoder


def test_stretches_in_use_are_not_forgotten(monkeypatch):
    monkeypatch.setattr(piece_bpe, "MAX_CACHED", 20)
    encoder, built = piece_bpe.PrefixEncoder(piece_bpe.PieceVocabulary(SentencePieceProcessor(model_proto=model()))), []
    last_pieces = encoder.last_pieces
    monkeypatch.setattr(encoder, "last_pieces", lambda stretch: built.append(stretch) or last_pieces(stretch))
    for i in range(100):
        encoder["▁often"], encoder[f"▁{i}"]
        assert len(encoder) + len(encoder.older) <= 20
    assert built.count("▁often") == 1


def test_digests_of_odd_texts(spark, tmp_path):
    library = SentencePieceProcessor(model_proto=model())
    rows = [(i, text, "x") for i, text in enumerate(ODD_TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, ids string").write.parquet(f"{tmp_path}/documents.parquet")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    encoded = [library.encode(text or "") for text in ODD_TEXTS]
    want = [(i, len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids))) for i, ids in enumerate(encoded)]
    assert sorted(map(tuple, piece_bpe.piece_digests(spark, str(tmp_path)).collect())) == want


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert piece_bpe.decode_pieces(piece_bpe.encode_pieces(none, model()), model()).count() == 0
