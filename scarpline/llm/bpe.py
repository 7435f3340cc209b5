"""Byte-pair encoding (BPE) using a depth-first traversal of a trie of the distinct words.

Removing the last token from a string's encoding gives the encoding of the remaining prefix, so one
token per trie node is enough to represent the encodings of all prefixes. A node's last token is the
unique token that ends at that node and would not merge with the preceding token. The traversal
computes it once per node, so common prefixes are encoded only once.

Vocabularies are JSON files in the ``tokenizers`` format. That library's normalizer and
pre-tokenizer are used unchanged; all merging is implemented in this module.
"""

import json
import math
import os
import re
import string
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StringType, StructType
from tokenizers import Tokenizer

from scarpline.llm.buffers import iter_text_batches

VOCABULARY_FILE = "word_bpe_49k.json"

# Bytes of text per trie, and per smaller batch used for whitespace splitting and output.
TRIE_TEXT_BYTES = 12 << 20
OUTPUT_TEXT_BYTES = 1 << 20

# Approximate size limit of the per-task cache of token pair compatibility checks.
MAX_CHECKED_PAIRS = 400_000

# Offset added to a word's last symbol to mark the word end. All byte-level symbols lie below it.
WORD_END = 0x200

# Fast path: most whitespace-delimited segments are these letters followed by this punctuation.
# Calling the library's pre-tokenizer on each one would take longer than all the merging.
PLAIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
PLAIN_PUNCTUATION = '!"#$%&()*+,-./:;=?@_'


def _concat_lists(
    lists: pa.ListArray, indices: Iterable[int], offsets: Iterable[int]
) -> pa.ListArray:
    """Take ``lists`` at ``indices`` and concatenate them into groups delimited by ``offsets``."""
    selected = lists.take(pa.array(indices, pa.int32()))
    return pa.ListArray.from_arrays(selected.offsets.take(offsets), selected.values)


class Vocabulary:
    """A byte-level BPE vocabulary that uses an end-of-word suffix and discards whitespace."""

    def __init__(self, path: str | None = None):
        """Load the vocabulary from ``path``, by default ``VOCABULARY_FILE`` in $TOKENIZER_DIR."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        added = config["added_tokens"]
        empty_vocab = {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self.splitter = Tokenizer.from_str(json.dumps(config | empty_vocab))
        suffix = model.get("end_of_word_suffix")
        unsupported = [
            not (suffix and self.splitter.normalizer and self.splitter.pre_tokenizer),
            config["decoder"],
            *(
                model.get(key)
                for key in ("dropout", "continuing_subword_prefix", "ignore_merges")
            ),
            *(
                t[key]
                for t in added
                for key in ("normalized", "single_word", "lstrip", "rstrip")
            ),
        ]
        if any(unsupported) or self._words("a é") != ["a", "Ã©"]:
            raise ValueError(
                f"{path} is not a plain byte-level vocabulary with word ends."
            )

        ids = model["vocab"]
        self.special = {token["content"]: token["id"] for token in added}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        # Derive the fast path's character mapping from the library and check that both split alike.
        self.spelling = {
            ord(c): "".join(self._words(c)) for c in PLAIN_LETTERS + PLAIN_PUNCTUATION
        }
        expected = [
            part.translate(self.spelling) for part in (PLAIN_LETTERS, PLAIN_PUNCTUATION)
        ]
        fast_pattern = re.compile(
            f"([{PLAIN_LETTERS}]+)([{re.escape(PLAIN_PUNCTUATION)}]*)"
        )
        splits_match = self._words(PLAIN_LETTERS + PLAIN_PUNCTUATION) == expected
        shadows_special = any(
            set(token) <= set(PLAIN_LETTERS + PLAIN_PUNCTUATION)
            for token in self.special
        )
        self.plain_pattern = (
            fast_pattern if splits_match and not shadows_special else re.compile("(?!)")
        )

        id_to_name = {token: name for name, token in (ids | self.special).items()}
        self.names = pa.array(
            [id_to_name.get(token) for token in range(max(id_to_name) + 1)]
        )

        def to_symbols(name: str) -> str:
            stem = name.removesuffix(suffix)
            return (
                name
                if stem in (name, "")
                else stem[:-1] + chr(ord(stem[-1]) + WORD_END)
            )

        # Keep only reachable merges: no lower-rank merge may cross the boundary between the parts.
        self.rank = [-1] * len(self.names)
        self.parts = {}
        self.merge_rank = {}
        tokens = {
            to_symbols(name): ids[name] for name in ids if len(to_symbols(name)) == 1
        }
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair, token = (ids[left], ids[right]), ids[left + right]
            if (
                to_symbols(left) in tokens
                and to_symbols(right) in tokens
                and self._stay_apart(*pair)
            ):
                self.rank[token], self.parts[token], self.merge_rank[pair] = (
                    rank,
                    pair,
                    rank,
                )
                tokens[to_symbols(left + right)] = token
        # Map every token prefix to its token id, or to -1 if the prefix is not itself a token.
        self.beginnings = {
            name[:end]: -1 for name in tokens for end in range(1, len(name))
        }
        self.beginnings |= tokens
        self.judged_pairs: dict[int, bool] = {}

    def _words(self, text: str) -> list[str]:
        normalized = self.splitter.normalizer.normalize_str(text)
        return [
            word for word, _ in self.splitter.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    def _pieces(self, segment: str) -> list[str | int]:
        """Split a whitespace-delimited segment into words and special token ids."""
        if plain_match := self.plain_pattern.fullmatch(segment):
            return [
                part.translate(self.spelling) for part in plain_match.groups() if part
            ]
        return [
            piece
            for part in self.special_pattern.split(segment)
            for piece in (
                [self.special[part]] if part in self.special else self._words(part)
            )
        ]

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check whether two tokens are compatible: their concatenation encodes to the same pair.

        The merges that built them are undone in reverse rank order. The check fails if a pair at
        the boundary would have merged before the merge that consumed one of its two tokens.
        """
        rank_limit = math.inf
        while self.merge_rank.get((left, right), math.inf) >= rank_limit:
            if self.rank[left] > self.rank[right]:
                rank_limit = self.rank[left]
                left = self.parts[left][1]
            elif self.rank[right] >= 0:
                # Merges of equal rank apply left to right, so the boundary pair also wins a tie.
                rank_limit = self.rank[right] + 1
                right = self.parts[right][0]
            else:
                return True
        return False

    def encode_words(self, words: Iterable[str]) -> dict[str, tuple[int, ...]]:
        """Return a mapping from each distinct word to its token ids.

        Inserting words in sorted order traverses their trie depth first, so only the nodes on the
        current path are kept in memory. Each node stores its last token, the depth where that token
        starts, and the minimum depth from which the rest of the path is still a token prefix.
        """
        if len(self.judged_pairs) > MAX_CHECKED_PAIRS:
            self.judged_pairs.clear()
        prefixes = self.beginnings
        pair_cache = self.judged_pairs
        vocab_size = len(self.names)
        path = [(-1, 0, 0)]
        prev_symbols = ""
        encodings = {}
        for word in sorted(words):
            symbols = word[:-1] + chr(ord(word[-1]) + WORD_END)
            common_prefix_len = 0
            for symbol, prev_symbol in zip(symbols, prev_symbols):
                if symbol != prev_symbol:
                    break
                common_prefix_len += 1
            del path[common_prefix_len + 1 :]

            min_start = path[-1][2]
            for depth in range(common_prefix_len + 1, len(symbols) + 1):
                while (token := prefixes.get(symbols[min_start:depth])) is None:
                    min_start += 1
                    if min_start == depth:
                        raise ValueError(f"The vocabulary lacks a symbol of {word!r}.")
                start = min_start
                while True:
                    if token >= 0:
                        if start == 0:
                            break
                        prev_token = path[start][0]
                        is_compatible = pair_cache.get(
                            pair_key := prev_token * vocab_size + token
                        )
                        if is_compatible is None:
                            is_compatible = pair_cache[pair_key] = self._stay_apart(
                                prev_token, token
                            )
                        if is_compatible:
                            break
                    start += 1
                    token = prefixes.get(symbols[start:depth], -1)
                path.append((token, start, min_start))

            tokens, depth = [], len(symbols)
            while depth:
                token, depth, _ = path[depth]
                tokens.append(token)
            encodings[word], prev_symbols = tuple(reversed(tokens)), symbols
        return encodings

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        chunks = [ids for _, ids in self.encode_in_parts(texts)]
        return pa.chunked_array(chunks, pa.list_(pa.int32())).combine_chunks()

    def encode_in_parts(self, texts: pa.Array) -> Iterator[tuple[slice, pa.ListArray]]:
        """Yield ``(row slice, token ids)`` in small batches. All rows share one trie.

        Whitespace-delimited segments are dictionary-encoded, so each distinct segment is processed
        once and each occurrence is stored only as an index until its batch is yielded.
        """
        row_slices = list(iter_text_batches(texts, OUTPUT_TEXT_BYTES))
        segment_offsets = []
        dict_chunks = []
        if not row_slices:
            return
        for rows in row_slices:
            segments = pc.ascii_split_whitespace(texts[rows].fill_null(""))
            segment_offsets.append(segments.offsets)
            dict_chunks.append(segments.flatten().dictionary_encode())
        dict_chunks = pa.chunked_array(dict_chunks).unify_dictionaries().chunks

        # Assign each distinct piece an index in order of first occurrence.
        piece_to_index = {}
        piece_indices = []
        piece_offsets = [0]
        for segment in dict_chunks[0].dictionary.to_numpy(zero_copy_only=False):
            for piece in self._pieces(segment):
                piece_indices.append(
                    piece_to_index.setdefault(piece, len(piece_to_index))
                )
            piece_offsets.append(len(piece_indices))
        encodings = self.encode_words(
            piece for piece in piece_to_index if isinstance(piece, str)
        )

        ids = pa.array(
            [encodings.get(piece) or [piece] for piece in piece_to_index],
            pa.list_(pa.int32()),
        )
        ids = _concat_lists(ids, piece_indices, piece_offsets)
        for rows, segments, offsets in zip(
            row_slices, dict_chunks, segment_offsets, strict=True
        ):
            yield rows, _concat_lists(ids, segments.indices, offsets)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each id list to space-separated token strings, skipping null and unknown ids."""
        values = ids.flatten().fill_null(-1).to_numpy()
        is_known = (values >= 0) & (values < len(self.names))
        is_known[is_known] = self.names.is_valid().to_numpy(zero_copy_only=False)[
            values[is_known]
        ]
        offsets = np.append(0, np.cumsum(ids.value_lengths().fill_null(0).to_numpy()))
        offsets -= np.searchsorted(np.flatnonzero(~is_known), offsets)
        names = pa.ListArray.from_arrays(
            offsets.astype(np.int32), self.names.take(values[is_known])
        )
        return pc.binary_join(names, " ")


def _release_memory() -> None:
    """Release freed memory that the allocators retain, even across stages in a reused worker."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def encode_texts(
    documents: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    packed: bool = False,
    decode: bool = False,
) -> DataFrame:
    """Replace the text column with ``token_ids``; if ``decode``, also add the ``decoded`` text.

    The ids are an array or, if ``packed``, a binary value of little-endian 32-bit integers, the
    format that training data loaders read. Special tokens in the text are recognised, but none are
    added. No truncation or padding is applied, regardless of text or word length.

    A null or empty text has no tokens. Each row is encoded independently, including duplicates, and
    empty input returns an empty DataFrame. Other columns are passed through, except that any with
    the same name as an output column are overwritten.
    """
    new_fields = StructType().add(
        "token_ids", BinaryType() if packed else ArrayType(IntegerType())
    )
    if decode:
        new_fields.add("decoded", StringType())
    # mapInArrow resolves columns by name, so give the passthrough columns safe temporary aliases.
    replaced_cols = {name.lower() for name in (text_column, *new_fields.names)}
    passthrough = {f"column_{n}": name for n, name in enumerate(documents.columns)}
    input_df = documents.select("*", F.make_valid_utf8(text_column)).toDF(
        *passthrough, "text"
    )
    passthrough = {
        alias: name
        for alias, name in passthrough.items()
        if name.lower() not in replaced_cols
    }
    input_df = input_df.select(*passthrough, "text")

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch[rows]
            for batch in batches
            for rows in iter_text_batches(batch["text"], TRIE_TEXT_BYTES)
        )
        for block in blocks:
            _release_memory()
            for rows, ids in vocabulary.encode_in_parts(block["text"]):
                output_ids = ids
                if packed:
                    byte_offsets = pa.py_buffer(4 * ids.offsets.to_numpy())
                    buffers = [None, byte_offsets, pa.py_buffer(ids.values.to_numpy())]
                    output_ids = pa.Array.from_buffers(pa.binary(), len(ids), buffers)
                columns = [*block[rows].select(list(passthrough)).columns, output_ids]
                if decode:
                    columns.append(vocabulary.decode(ids))
                yield pa.record_batch(columns, [*passthrough, *new_fields.names])
        _release_memory()

    schema = StructType([*input_df.drop("text").schema, *new_fields])
    return input_df.mapInArrow(encode_batches, schema).toDF(
        *passthrough.values(), *new_fields.names
    )


def decode_tokens(
    rows: DataFrame, vocabulary: Vocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode an array of token ids into a ``decoded`` column, overwriting any existing one.

    The vocabulary has no decoder, so the text is the token strings joined by spaces, including
    special tokens. Null and unknown ids are skipped, and a null array decodes to an empty string.
    """

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return vocabulary.decode(ids)

    return rows.withColumn("decoded", decode(ids_column))


def token_digests(
    spark: SparkSession, sf_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    return encode_texts(
        documents, Vocabulary(vocabulary_path), packed=True, decode=True
    ).select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
