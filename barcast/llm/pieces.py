"""SentencePiece models run by the tokenizers library.

The model file is a protobuf with the pieces, their scores and the normalizer.  From it
an equal tokenizer is built: normalizer, metaspace marker, scores or merges, and byte
fallback.  It encodes batches of texts on several threads.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

from barcast.llm.encoding import WordMemory
from barcast.llm.storage import data_table
from barcast.llm.words import mix, small_batches, split_words, text_bytes

SPACE = "▁"
_END = "\x01"
_SPACE_ONLY = np.arange(256) == 32
_NORMAL, _UNKNOWN, _USER, _BYTE = 1, 2, 4, 6


def read_model(path: str):
    """The parsed protobuf of a SentencePiece model file."""
    model = sentencepiece_model_pb2.ModelProto()
    with open(path, "rb") as file:
        model.ParseFromString(file.read())
    return model


def _merges(pieces: list) -> list[tuple[str, str]]:
    """Pairs that a BPE model joins: both ways of every cut of a piece into two pieces, best score first."""
    ids = {p.piece: i for i, p in enumerate(pieces) if p.type in (_NORMAL, _USER)}
    pairs = []
    for text, i in ids.items():
        cuts = [(text[:k], text[k:]) for k in range(1, len(text)) if text[:k] in ids and text[k:] in ids]
        pairs += [(-pieces[i].score, ids[a], ids[b], a, b) for a, b in cuts]
    return [(a, b) for *_, a, b in sorted(pairs)]


def build_tokenizer(path: str):
    """A tokenizers-library tokenizer that gives the same ids as the SentencePiece model."""
    model = read_model(path)
    pieces, rules = list(model.pieces), model.normalizer_spec
    unknown = next(i for i, p in enumerate(pieces) if p.type == _UNKNOWN)
    fallback = model.trainer_spec.byte_fallback
    if model.trainer_spec.model_type == 1:
        core = models.Unigram([(p.piece, p.score) for p in pieces], unknown, fallback)
    elif model.trainer_spec.model_type == 2:
        core = models.BPE({p.piece: i for i, p in enumerate(pieces)}, _merges(pieces), unk_token=pieces[unknown].piece, fuse_unk=True, byte_fallback=fallback)
    else:
        raise ValueError("only unigram and BPE models are supported")
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(rules.precompiled_charsmap)] if rules.precompiled_charsmap else []
    if rules.remove_extra_whitespaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    steps += [normalizers.Prepend(SPACE)] if rules.add_dummy_prefix else []
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE)])
    if not any(SPACE in p.piece.lstrip(SPACE) for p in pieces):
        # No piece goes on after a word's end, so words are encoded, and remembered, one by one.
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{SPACE}*[^{SPACE}]+|{SPACE}+"), "isolated")
    return tokenizer


class PieceEncoder:
    """Encodes text columns, by way of distinct words where the model keeps words apart."""

    def __init__(self, path: str):
        self.tokenizer, rules = build_tokenizer(path), read_model(path).normalizer_spec
        plain = rules.add_dummy_prefix and not rules.precompiled_charsmap and not rules.remove_extra_whitespaces
        self.memory = None
        if plain and self.tokenizer.pre_tokenizer:
            words = build_tokenizer(path)
            words.normalizer = normalizers.Replace(" ", SPACE)  # words come with their spaces
            self.memory = WordMemory(words)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts together, and how many each has."""
        if self.memory is None or pc.any(pc.match_substring(column.fill_null(""), SPACE)).as_py():  # a marker in the text joins its spaces
            found = [np.asarray(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(column.fill_null("").to_pylist(), add_special_tokens=False)]
            return np.concatenate([np.zeros(0, np.uint32), *found]), np.fromiter(map(len, found), np.int64, len(found))
        # A closing mark ends every text, so that spaces at its end have a word to go with.
        column = pc.binary_join_element_wise(column.fill_null(""), _END, "")
        data, offsets = text_bytes(column)
        words = split_words(column, fold_case=False, breaks=_SPACE_ONLY)
        before = np.concatenate([[0], words.ends[:-1]])
        before[words.first[:-1]] = offsets[:-1] - 1  # the model puts one space before a text
        spaces = words.starts - before
        last = np.zeros(len(words.hashes), bool)
        last[words.first[1:] - 1] = True
        spaces[last & (words.ends - words.starts == 1) & (before < offsets[:-1].repeat(np.diff(words.first))) & (spaces == 1)] = 0  # an empty text
        keys = mix(words.hashes + spaces.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + last)

        def word(i: int) -> str:
            return " " * int(spaces[i]) + data[words.starts[i] : words.ends[i] - last[i]].tobytes().decode()

        ids, counts = self.memory.encode(keys, word)
        return ids, np.diff(np.concatenate([[0], np.cumsum(counts)])[words.first])


class PieceDecoder:
    """Texts from ids by a table of each piece's bytes."""

    def __init__(self, path: str):
        model = read_model(path)
        self.prefix = model.normalizer_spec.add_dummy_prefix
        shown = {_NORMAL: lambda p: p.replace(SPACE, " ").encode(), _USER: lambda p: p.replace(SPACE, " ").encode(), _BYTE: lambda p: bytes([int(p[3:5], 16)]), _UNKNOWN: lambda p: " ⁇ ".encode()}
        self.table = [shown.get(p.type, lambda p: b"")(p.piece) for p in model.pieces]

    def decode(self, ids: list[int]) -> str:
        """The text; bytes that aren't UTF-8 become replacement characters."""
        text = b"".join(map(self.table.__getitem__, ids)).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


@lru_cache(maxsize=1)
def _coders(path: str) -> tuple[PieceEncoder, PieceDecoder]:
    """One encoder and decoder for all tasks of a Python worker."""
    return PieceEncoder(path), PieceDecoder(path)


def _coder(path: str, threads: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "true" if threads > 1 else "false"
        os.environ["RAYON_NUM_THREADS"] = str(threads)
        encoder, decoder = _coders(path)
        for batch in small_batches(batches, "text"):
            ids, counts = encoder.encode(batch.column("text"))
            ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            every = ids.tolist()
            same = [decoder.decode(every[a:b]) == (t or "") for a, b, t in zip(ends[:-1], ends[1:], batch.column("text").to_pylist())]
            pieces = pa.ListArray.from_arrays(ends, ids.astype(np.int32))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_pieces": counts.astype(np.int64), "decodes": pa.array(same, pa.bool_()), "pieces": pieces})

    return code


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """``doc_id, n_pieces, decodes, pieces`` for each row, from its whole text.

    ``decodes`` says whether decoding the ids gives the text back, which a model whose
    normalizer changes nothing does for every text.  A null text counts as empty and has no
    pieces.  Every task uses as many threads as Spark reserves cores for it.
    """
    threads = int(docs.sparkSession.sparkContext.getConf().get("spark.task.cpus", "1"))
    return docs.select("doc_id", "text").mapInArrow(_coder(model_path, threads), "doc_id long, n_pieces long, decodes boolean, pieces array<int>")


def document_pieces(spark, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document."""
    return encode_pieces(data_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
