import hashlib
import itertools
import os
import random
import struct

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from scarpline.llm import bpe
from tests.compare import assert_same_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "It's WE'LL 2024, isn't it?!",
    "It's WE'LL 2024, isn't it?!",
    "a<|endoftext|><|startoftext|>b <|ENDOFTEXT|> </w> x</w>",
    "ΟΔΥΣΣΕΥΣ İstanbul ǅ e\u0301 \u0301a ſ ẞ 한국어 日本語 ½²٣",
    "no\u00a0break\u2028line\u0085next\x1cfile\u200bzero\0nul\ufeff 👩‍👩‍👧",
    "ab" * 20_000 + " " + "z" * 5001,
]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE)
    )


def test_trie_encoding_matches_reference_tokenizer(vocabulary, library):
    rng = random.Random(5)
    tokens = [token.removesuffix("</w>") for token in sorted(library.get_vocab())]
    texts = [
        "".join(letters)
        for size in range(9)
        for letters in itertools.product("aho", repeat=size)
    ]
    texts += ["".join(rng.choices(tokens, k=3)) for _ in range(20_000)]
    texts += ["".join(rng.choices("!.*-'s😂", k=12)) for _ in range(2000)]
    texts += [
        "".join(chr(rng.randrange(0xD000)) for _ in range(8)) for _ in range(2000)
    ]
    texts += [
        "".join(
            rng.choices(bpe.PLAIN_LETTERS, k=4)
            + rng.choices(bpe.PLAIN_PUNCTUATION, k=n % 4)
        )
        for n in range(5000)
    ]
    expected = [
        encoding.ids
        for encoding in library.encode_batch(texts, add_special_tokens=False)
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == expected


def test_digests_match_reference_tokenizer(
    spark, table, tiny_dir, tmp_path, library, monkeypatch
):
    monkeypatch.setattr(bpe, "TRIE_TEXT_BYTES", 30_000)
    monkeypatch.setattr(bpe, "OUTPUT_TEXT_BYTES", 7_000)
    texts = (
        EDGE_CASE_TEXTS
        + pq.read_table(f"{tiny_dir}/documents.parquet")["text"].to_pylist()
    )
    documents_df = table(list(enumerate(texts)), "doc_id long, text string")
    documents_df.write.parquet(f"{tmp_path}/documents.parquet")
    expected = []
    for doc_id, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            library.decode(ids, False).encode(),
        )
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(p).hexdigest() for p in payloads))
        )
    assert_same_rows(bpe.token_digests(spark, str(tmp_path)), expected)


def test_preserves_other_columns_and_overwrites_conflicting_ones(table, vocabulary):
    documents_df = table([(None, "Hello world"), (2, None)], "doc_id long, text string")
    encoded_df = bpe.encode_texts(
        documents_df.withColumn("token_ids", F.lit("old")), vocabulary
    )
    expected = [(None, [3306, 1002], "hello</w> world</w>"), (2, [], "")]
    assert_same_rows(bpe.decode_tokens(encoded_df, vocabulary), expected)
    assert bpe.encode_texts(documents_df.limit(0), vocabulary).collect() == []


def test_decoding_skips_invalid_token_ids(table, vocabulary):
    df = table([(None,), ([None, 3306, -4, 10**6, 49407],)], "token_ids array<int>")
    decoded_df = bpe.decode_tokens(df, vocabulary).select("decoded")
    assert_same_rows(decoded_df, [("",), ("hello</w> <|endoftext|>",)])


def test_rejects_unsupported_vocabulary_type():
    with pytest.raises(ValueError, match="word ends"):
        bpe.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_encoding_is_independent_of_batch_size(vocabulary, monkeypatch):
    texts = pa.array(EDGE_CASE_TEXTS)
    expected = vocabulary.encode(texts)
    monkeypatch.setattr(bpe, "OUTPUT_TEXT_BYTES", 1)
    assert len(list(vocabulary.encode_in_parts(texts))) == len(texts)
    assert (
        vocabulary.encode(texts) == expected and len(vocabulary.encode(texts[:0])) == 0
    )
