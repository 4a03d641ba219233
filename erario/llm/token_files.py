"""Token ids of documents in Parquet files that can be read selectively."""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterable, Iterator
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from erario.llm.shared import start_in_parts
from erario.session import setting

# Token ids repeat, so their column is dictionary encoded (a vocabulary of 50,000 ids takes 200 kB a row
# group); lengths and document ids fall back on delta encoding, which needs the second format version.
# Page indexes let a reader fetch the pages of a few documents out of a row group.
FILE_OPTIONS = {
    "compression": "zstd", "parquet.writer.version": "PARQUET_2_0", "parquet.enable.dictionary": "true",
    "parquet.block.size": str(64 << 20), "parquet.page.size": str(256 << 10), "parquet.page.row.count.limit": "1000",
}
# Distinct pieces of text, other than plain words, whose ids a worker remembers; later ones are encoded each time.
CACHED_PIECES = 100_000
# Distinct plain words whose ids a worker remembers, in Arrow arrays that take some 30 bytes a word.
CACHED_WORDS = 400_000
# Bytes of text that are encoded at once; each distinct word in them is looked up once.
BLOCK_BYTES = 2_000_000
# Documents that Spark hands to a worker at once. Both sides hold such a batch several times over.
BATCH_ROWS = 1_000
# Words in one text for the tokenizer.
WORDS = 200
# Patterns for Arrow, whose \s is ASCII only. Texts and pieces are cut at NUL characters that these put between their groups.
_SPACE = r"\s\v\x{1c}-\x{1f}\x{85}\p{Z}"
_SPACES = f"[{_SPACE}] "
_BREAK = f"([^{_SPACE}]) "
_WORD_END = r"(\p{L})(\P{L})"
_LINE_BREAK = f"([^{_SPACE}])\n(\\p{{L}})"


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (b for b in range(256) if b not in plain)
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


def _merges_words(vocabulary: Iterable[str], letters: dict[int, str]) -> bool:
    """Whether a token of a byte-level vocabulary holds a space that follows anything but white space."""
    spelled = "\n".join(vocabulary).translate({ord(letter): b for b, letter in letters.items()})
    return bool(re.search(r"\S ", spelled.encode("latin-1", "replace").decode(errors="replace")))


def _join(values: pa.Array, lists: pa.Array, codes: pa.Array) -> pa.Array:
    """Per list, the binary values that its items' codes name, one after another."""
    flat = values.take(codes)
    ends = np.frombuffer(flat.buffers()[1], np.int32)[lists.offsets.to_numpy()]
    return pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(ends), flat.buffers()[2]])


class PieceEncoder:
    """Encodes texts to 32-bit little-endian ids, equal pieces of a block of texts only once.

    A byte-level tokenizer never merges across a space that follows other
    text, across the end of a word, or across a single line break, so the ids
    of the pieces between such places are the ids of the text. Texts of any
    other tokenizer are encoded whole.
    """

    def __init__(self, path: str):
        # Other tasks use the other cores; threads of its own would only take memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        before = self.tokenizer.pre_tokenizer
        self.splits = (isinstance(before, ByteLevel) and before.use_regex and not before.add_prefix_space
                       and not self.tokenizer.normalizer)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.letters = _byte_letters()
        self.splits = self.splits and not _merges_words(vocabulary, self.letters)
        self.begins_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.begins_word[[i for token, i in vocabulary.items() if token.startswith(self.letters[32])]] = True
        # The same vocabulary and merges for words that are already spelled in its letters, which spares a search for words.
        self.spelled = Tokenizer(self.tokenizer.model)
        self.words, self.word_ids = pa.array([], pa.string()), pa.array([], pa.binary())
        self.known: dict[str, bytes] = {}

    def _ids(self, pieces: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return [pack(f"<{len(ids)}I", *ids) for ids in (e.ids for e in found)]

    def _new_word_ids(self, words: pa.Array) -> pa.Array:
        """Ids of words that begin with their only space, encoded as a few texts: a token that begins with a space begins a word."""
        found = [np.zeros(0, "<u4")]
        for first in range(0, len(words), WORDS):
            text = "".join(words.slice(first, WORDS).to_pylist()).encode().decode("latin-1").translate(self.letters)
            found.append(np.array(self.spelled.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4"))
        ids = np.concatenate(found)
        ends = np.append(4 * np.flatnonzero(self.begins_word[ids]), 4 * len(ids)).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(words), [None, pa.py_buffer(ends), pa.py_buffer(ids)])

    def _word_ids(self, words: pa.Array) -> pa.Array:
        """Ids of distinct words that begin with their only space, new ones from the tokenizer and others from memory."""
        place = pc.index_in(words, self.words)
        new = place.is_null()
        unknown = words.filter(new)
        ids = pa.concat_arrays([self.word_ids, self._new_word_ids(unknown)])
        found = ids.take(pc.replace_with_mask(place, new, pa.array(np.arange(len(self.words), len(ids), dtype=np.int32))))
        if len(self.words) < CACHED_WORDS:
            self.words, self.word_ids = pa.concat_arrays([self.words, unknown]), ids
        return found

    def _other_ids(self, pieces: list[str]) -> pa.Array:
        new = [p for p in pieces if p not in self.known]
        found = dict(zip(new, self._ids(new), strict=True))
        if len(self.known) < CACHED_PIECES:
            self.known |= found
        return pa.array([found[p] if p in found else self.known[p] for p in pieces], pa.binary())

    def _piece_ids(self, pieces: pa.Array) -> pa.Array:
        """Ids of distinct pieces. Words, the marks after them and line breaks are encoded apart, as they recur in many."""
        cut = pc.replace_substring_regex(pieces, _LINE_BREAK, "\\1\0\n\0\\2")
        parts = pc.split_pattern(pc.replace_substring_regex(cut, _WORD_END, "\\1\0\\2"), "\0")
        codes = parts.flatten().dictionary_encode()
        plain = pc.match_substring_regex(codes.dictionary, r"^ \p{L}+$")
        words, others = codes.dictionary.filter(plain), codes.dictionary.filter(pc.invert(plain))
        found = pa.concat_arrays([self._word_ids(words), self._other_ids(others.to_pylist())])
        plain = plain.to_numpy(zero_copy_only=False)
        place = np.where(plain, np.cumsum(plain) - 1, len(words) + np.cumsum(~plain) - 1)
        return _join(found, parts, pa.array(place[codes.indices.to_numpy()]))

    def encode_column(self, texts: pa.Array) -> pa.Array:
        """The ids of each text of a column without nulls, as binary values."""
        whole = pa.array(np.full(len(texts), not self.splits))
        for token in [*self.special, "\0"]:
            whole = pc.or_(whole, pc.match_substring(texts, token))
        apart = pa.array(self._ids(texts.filter(whole).to_pylist()), pa.binary())
        texts = pc.if_else(whole, "", texts)
        spaces = pc.match_substring_regex(texts, _SPACES)  # a space may belong to the white space before it
        cut = pc.replace_with_mask(pc.replace_substring(texts, " ", "\0 "), spaces,
                                   pc.replace_substring_regex(texts.filter(spaces), _BREAK, "\\1\0 "))
        lists = pc.split_pattern(cut, "\0")
        codes = lists.flatten().dictionary_encode()
        return pc.replace_with_mask(_join(self._piece_ids(codes.dictionary), lists, codes.indices), whole, apart)

    def encode(self, texts: list[str]) -> list[bytes]:
        return self.encode_column(pa.array(texts, pa.string())).to_pylist()


_ENCODERS: dict[str, PieceEncoder] = {}  # lives as long as the worker, over many tasks


def write_tokens(
    docs: DataFrame, path: str, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 0,
) -> None:
    """Encode whole texts and write them to new Parquet files in ascending order of the id.

    Columns: the id, ``n_tokens`` and ``tokens`` (``end_id`` closes each
    document). A null text has the end id only. Null ids come first; rows
    that share an id follow each other in the order of a hash of their text.
    Every executor must be able to read ``tokenizer_path``.
    """
    rows = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    order = ["_id", F.xxhash64("_text")]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _ENCODERS.get(tokenizer_path) or _ENCODERS.setdefault(tokenizer_path, PieceEncoder(tokenizer_path))
        end = pa.scalar(np.array([end_id], "<u4").tobytes(), pa.binary())
        for batch in batches:
            before = np.cumsum(pc.binary_length(batch.column(1)).to_numpy().astype(np.int64)) // BLOCK_BYTES
            cuts = [0, *(np.flatnonzero(np.diff(before)) + 1).tolist(), len(batch)]
            for part in (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:], strict=False) if a < b):
                ids = pc.binary_join_element_wise(encoder.encode_column(part.column(1)), end, b"")
                offsets = np.frombuffer(ids.buffers()[1], np.int32)[: len(ids) + 1] // 4
                values = pa.Array.from_buffers(pa.int32(), int(offsets[-1]), [None, ids.buffers()[2]])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.diff(offsets).astype(np.int64)), pa.ListArray.from_arrays(pa.array(offsets), values)],
                    [id_col, "n_tokens", "tokens"])
        pa.default_memory_pool().release_unused()  # an idle worker keeps its encoder only

    kind = rows.schema["_id"].dataType.simpleString()
    tokens = ordered.mapInArrow(encode, f"`{id_col}` {kind}, n_tokens long, tokens array<int>")
    with setting(docs.sparkSession, "spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS)):
        tokens.write.options(**FILE_OPTIONS).parquet(path)


def token_index(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """Read token files back: per document its ``start`` in the whole stream, length and checksum.

    ``ids_crc32`` is the CRC-32 of the ids as 32-bit little-endian integers.
    Starts come from the lengths alone, in the order of the files and of the
    rows in them.
    """
    part = F.regexp_extract(F.col("_metadata.file_name"), r"part-(\d+)", 1).cast("int")
    files = spark.read.parquet(path).withColumns({"_part": part, "_row": F.col("_metadata.row_index")})
    sums = files.groupBy("_part").agg(F.sum("n_tokens").alias("_sum"))

    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _ENCODERS.clear()  # a worker that wrote the files before needs their memory now
        for batch in batches:
            tokens = batch.column(batch.schema.get_field_index("tokens"))
            ends = tokens.offsets.to_numpy()
            data = memoryview(tokens.values.to_numpy(zero_copy_only=False).astype("<u4")).cast("B")
            sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(ends, ends[1:], strict=False)]
            rest = [n for n in batch.schema.names if n != "tokens"]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in rest), pa.array(sums, pa.int64())], [*rest, "ids_crc32"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in files.schema if f.name != "tokens")
    found = files.mapInArrow(checksum, f"{fields}, ids_crc32 long")
    return start_in_parts(found, sums, ["_row"], "n_tokens", "start").select(id_col, "start", "n_tokens", "ids_crc32")
