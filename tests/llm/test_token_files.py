"""Token files against the tokenizer run on whole texts."""

import os
import sys
import zlib

import numpy as np
from tokenizers import Tokenizer

from erario.llm import queries, token_files
from tests.llm.corpora import SCHEMA, odd_documents

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = ["a  b\n c", "x\n\n  y ", "tab\t b", "é  z", "a b ", "  lead", "it's \0 x", "\n", " ", "Öl... , .,", "<|endoftext|> a", "a <|endoftext|> b", "3.5, x1.", "日本 語。",
       "one.\ntwo\n\nthree\n four\n", "it's\nits' a\nb\nc", "x² Ⅷ\u00a0 y\u2003z\x1c q", "don't#a_b ...\r\nend"]


def test_pieces_give_the_ids_of_whole_texts():
    encoder, plain = token_files.PieceEncoder(TOKENIZER), Tokenizer.from_file(TOKENIZER)
    texts = ODD + [text or "" for _, text, *_ in odd_documents()]
    for _ in range(2):  # the second time from memory
        for text, ids in zip(texts, encoder.encode(texts), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_remembered_pieces_take_little_memory():
    encoder = token_files.PieceEncoder(TOKENIZER)
    encoder.encode([" ".join(f"vo{a}ne{b}" for a in "abcdefghij" for b in "klmnopqrst")])  # made-up words
    each = sum(sys.getsizeof(piece) + sys.getsizeof(ids) for piece, ids in encoder.known.items()) / len(encoder.known)
    # Two workers an executor remember that much, beside what the JVM holds after other steps.
    assert token_files.CACHED_PIECES * each < 50e6


def test_a_word_is_encoded_once_for_many_texts(monkeypatch):
    encoder, seen = token_files.PieceEncoder(TOKENIZER), []
    for name in ("tokenizer", "spelled"):
        class Counted:
            inner = getattr(encoder, name)

            def encode_batch_fast(self, texts, **options):
                seen.extend(texts)
                return self.inner.encode_batch_fast(texts, **options)
        monkeypatch.setattr(encoder, name, Counted())
    encoder.encode([f"a stone, a river{mark}\nriver stone{mark} stone" for mark in ".,!?;"] * 20)
    assert sum(map(len, seen)) < 60


def test_a_word_is_remembered_between_blocks(monkeypatch):
    encoder, seen = token_files.PieceEncoder(TOKENIZER), []
    monkeypatch.setattr(encoder, "_new_word_ids", lambda words, inner=encoder._new_word_ids: seen.extend(words.to_pylist()) or inner(words))
    first, again = (encoder.encode([text]) for text in ("A stone, a river stone", "A stone, a river stone"))
    encoder.encode(["A river valley"])
    assert first == again and sorted(seen) == [" a", " river", " stone", " valley"]


def test_vocabularies_that_merge_words_are_recognised():
    letters = token_files._byte_letters()
    assert not token_files._merges_words(["Ġthe", "ĠĠ", "ĠÂłĠ", "é", "Ċ"], letters)
    assert token_files._merges_words(["Ġthe", "ofĠthe"], letters)


def test_other_tokenizers_encode_whole_texts():
    encoder = token_files.PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    [ids] = encoder.encode(["Some  words, here."])
    assert np.frombuffer(ids, "<u4").tolist() == encoder.tokenizer.encode("Some  words, here.", add_special_tokens=False).ids


def test_stream_positions_and_checksums(spark, scratch):
    rows = odd_documents() + [(900 + i, text, "en", "a", 0) for i, text in enumerate(ODD)]
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{scratch}/documents.parquet")
    tokenizer = Tokenizer.from_file(TOKENIZER)
    want, start = [], 0
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, queries.token_stream(spark, scratch).collect())) == sorted(want)


def test_workers_get_few_documents_at_once(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "BATCH_ROWS", 3)
    sizes = spark.sparkContext.accumulator(0)

    class Encoder:
        def encode_column(self, texts):
            sizes.add(len(texts) > 3)
            return texts.cast("binary")

    monkeypatch.setattr(token_files, "_ENCODERS", {"made up": Encoder()})
    docs = spark.createDataFrame([(i, "text") for i in range(20)], "doc_id long, text string").coalesce(1)
    token_files.write_tokens(docs, f"{scratch}/tokens", "made up")
    assert spark.read.parquet(f"{scratch}/tokens").count() == 20 and sizes.value == 0


def test_no_documents(spark, scratch):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/documents.parquet")
    assert queries.token_stream(spark, scratch).count() == 0
