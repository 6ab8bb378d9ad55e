"""Sequence packing: concatenate all documents into one token stream and split it into fixed-length sequences.

The first pass tokenises and records each document's offset within its partition. Prefix sums over the partition
totals convert these to global offsets, which the second pass uses to split documents into segments. Tokens are written
once and never shuffled, unless the caller asks for assembled sequences.
"""

import itertools
import os
import string
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    when,
)
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from clipgauge.llm.arrays import bounded_slices, sizes_to_offsets
from clipgauge.llm.texts import TextBlock, iter_text_blocks
from clipgauge.operators.ranking import rank_within
from clipgauge.operators.skew import lookup_join
from clipgauge.sources.reuse import materialise

SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 1
ID_BYTES = 4

_BLOCK_BYTES = 2**22
_BYTES_PER_CALL = 2**14
_MAX_CACHED_WORDS = 2**19
_MAX_CACHED_BYTES = 2**24


def _build_byte_mask(byte_values: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_IS_ASCII_LETTER = _build_byte_mask(string.ascii_letters.encode())
# UTF-8 leading bytes that cannot start a whitespace character.
_IS_WORD_START = _build_byte_mask(set(range(0x21, 0x100)) - {0xC2, 0xE1, 0xE2, 0xE3})


class CachingWordEncoder:
    """Wraps a tokenizer with a per-word cache, producing the same token ids.

    A byte-level tokenizer never merges across a word's leading space or from a letter into punctuation, so texts can be
    split at those boundaries into words, nearly all of which are cache hits. Other tokenizers receive whole texts.
    """

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._tokenizer = tokenizer
        self._cuts_words = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and not any(
                " " in token.content or token.lstrip or token.rstrip
                for token in added_tokens
            )
        )
        added_token_chars = "".join(token.content for token in added_tokens)
        self._ends_a_word = _build_byte_mask(
            ord(char) for char in string.punctuation if char not in added_token_chars
        )
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, block: TextBlock, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the offsets of the texts."""
        boundaries = self._cuts(block)
        num_cached = len(self._words)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(block.data)]
        words = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
        # Cached words come first so that they keep their dictionary indices.
        dict_array = pa.concat_arrays([self._words, words]).dictionary_encode()
        end_token = pa.array([[end_id]], self._ids.type)
        ids = pa.concat_arrays(
            [
                self._ids,
                *self._ask_tokenizer(dict_array.dictionary[num_cached:]),
                end_token,
            ]
        )
        self._remember(dict_array.dictionary, ids)

        # The newline that terminates each text in the block is a separate word; map it to the end token.
        word_offsets = np.searchsorted(boundaries, block.offsets)
        indices = dict_array.indices[num_cached:].to_numpy().copy()
        indices[word_offsets[1:] - 1] = len(ids) - 1
        encoded = ids.take(indices)
        return encoded.values.to_numpy(), encoded.offsets.to_numpy()[word_offsets]

    def _cuts(self, block: TextBlock) -> np.ndarray:
        data = np.frombuffer(block.data, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._cuts_words:
            is_boundary[:-2] = (data[:-1] == ord(" ")) & _IS_WORD_START[data[1:]]
            is_boundary[1:-1] |= (
                _IS_ASCII_LETTER[data[:-1]] & self._ends_a_word[data[1:]]
            )
        is_boundary[block.offsets] = is_boundary[block.offsets[1:] - 1] = True
        return np.flatnonzero(is_boundary)

    def _ask_tokenizer(self, words: pa.LargeBinaryArray) -> Iterator[pa.LargeListArray]:
        for chunk in bounded_slices(
            pc.binary_length(words).to_numpy(), _BYTES_PER_CALL
        ):
            strings = [
                word.decode(errors="replace") for word in words[chunk].to_pylist()
            ]
            encoded = [
                result.ids
                for result in self._tokenizer.encode_batch_fast(
                    strings, add_special_tokens=False
                )
            ]
            ids = np.fromiter(itertools.chain.from_iterable(encoded), np.uint32)
            yield pa.LargeListArray.from_arrays(
                sizes_to_offsets(list(map(len, encoded))), ids
            )

    def _remember(self, words: pa.LargeBinaryArray, ids: pa.LargeListArray) -> None:
        """Cache words up to the size limits, keeping the earliest since common words tend to appear early."""
        sizes = pc.binary_length(words[:_MAX_CACHED_WORDS]).to_numpy()
        count = np.searchsorted(np.cumsum(sizes), _MAX_CACHED_BYTES)
        self._words, self._ids = words[:count], ids[:count]


def _tokenise_partition(
    shared: Broadcast, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    # A Python worker reuses its copy of a broadcast across tasks, so storing the encoder there preserves its cache.
    if "encoder" not in shared.value:
        shared.value["encoder"] = CachingWordEncoder(
            Tokenizer.from_str(shared.value["definition"])
        )
    encoder, token_offset = shared.value["encoder"], 0
    for batch in batches:
        row_offset = 0
        for block in iter_text_blocks(batch["text"], _BLOCK_BYTES):
            ids, offsets = encoder.encode(block, end_id)
            packed_ids = [
                document.tobytes()
                for document in np.split(ids.astype("<u4", copy=False), offsets[1:-1])
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].slice(row_offset, len(block)),
                    "part": np.full(len(block), TaskContext.get().partitionId()),
                    "part_offset": token_offset + offsets[:-1],
                    "doc_tokens": np.diff(offsets),
                    "ids": pa.array(packed_ids, pa.binary()),
                }
            )
            row_offset = row_offset + len(block)
            token_offset = token_offset + len(ids)


def pack(
    documents: DataFrame,
    tokenizer_path: str,
    length: int = SEQUENCE_LENGTH,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Tokenise documents and pack them into sequences of ``length`` tokens; only the last sequence can be shorter.

    Each document is encoded with the given ``tokenizers`` file, without adding special tokens, and ends with ``end_id``.
    An empty or null text therefore yields one token. All rows are packed, including duplicates and rows with null ids.

    Returns one row per document segment: ``doc_id``, ``start`` within the document, ``length``, ``ids`` as
    little-endian uint32 values, ``doc_tokens``, ``sequence_id``, ``offset`` within the sequence, and
    ``doc_position``, the document's global offset in the token stream, which distinguishes duplicate rows.
    """
    tokenizer_state = {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    tokenise = partial(
        _tokenise_partition,
        documents.sparkSession.sparkContext.broadcast(tokenizer_state),
        end_id,
    )
    tokenised = materialise(
        documents.select(col("doc_id").cast("long"), "text").mapInArrow(
            tokenise,
            "doc_id long, part long, part_offset long, doc_tokens long, ids binary",
        )
    )
    partition_totals = tokenised.groupBy("part").agg(
        F.sum("doc_tokens").alias("tokens")
    )
    partition_offsets = rank_within(
        partition_totals, [], ["part"], total="tokens"
    ).select("part", (col("running_total") - col("tokens")).alias("part_start"))
    with_offsets = lookup_join(tokenised, partition_offsets, "part", hot={})

    doc_start = col("part_start") + col("part_offset")
    sequence_start = col("sequence_id") * length
    doc_end = doc_start + col("doc_tokens")
    sequence_ids = sequence(
        *(
            call_function("div", offset, lit(length))
            for offset in (doc_start, doc_end - 1)
        )
    )
    segment_start = greatest(doc_start, sequence_start)
    start = segment_start - doc_start
    size = least(doc_end, sequence_start + length) - segment_start
    return with_offsets.withColumn("sequence_id", explode(sequence_ids)).select(
        "doc_id",
        start.alias("start"),
        size.alias("length"),
        substring(
            "ids", (start * ID_BYTES + 1).cast("int"), (size * ID_BYTES).cast("int")
        ).alias("ids"),
        "doc_tokens",
        "sequence_id",
        (segment_start - sequence_start).alias("offset"),
        doc_start.alias("doc_position"),
    )


def assemble_sequences(
    segments: DataFrame, length: int = SEQUENCE_LENGTH, padding_id: int = 0
) -> DataFrame:
    """Concatenate segments into training rows: ``sequence_id``, ``ids``, unpadded ``tokens`` count and ``boundaries``.

    A short sequence is padded to ``length``, unless its own length is a power of two.
    """
    sorted_segments = sort_array(
        collect_list(struct("offset", "length", "doc_id", "start", "ids"))
    )
    sequences = segments.groupBy("sequence_id").agg(
        sorted_segments.alias("pieces"), F.sum("length").alias("tokens")
    )
    ids = aggregate(
        "pieces", lit(b""), lambda acc, segment: concat(acc, segment["ids"])
    )
    padded = rpad(ids, length * ID_BYTES, lit(padding_id.to_bytes(ID_BYTES, "little")))
    return sequences.select(
        "sequence_id",
        when(bit_count("tokens") == 1, ids).otherwise(padded).alias("ids"),
        "tokens",
        transform("pieces", lambda segment: segment.dropFields("ids")).alias(
            "boundaries"
        ),
    )
