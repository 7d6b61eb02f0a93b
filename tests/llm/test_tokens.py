import hashlib
import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.errors import PythonException

from skyledger.llm import bpe, queries, tokens
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, read_sample_rows


def make_random_texts() -> list[str]:
    """Generate random strings from symbols that trigger tokenizer splitting or normalization."""
    generator = random.Random(1)
    symbols = [
        *"aZsté İΣ'1.,\n\t",
        "'ll",
        "  ",
        "́",
        " ",
        " ",
        "\x1c",
        "漢",
        "ʹ",
        "\r\n",
    ]
    return [
        "".join(generator.choices(symbols, k=generator.randint(0, 25)))
        for _ in range(3000)
    ]


@pytest.fixture(scope="module")
def ranks_file():
    return tokens.vocabulary_file(queries.BPE_RANKS)


def make_tiktoken_encoder(ranks_file: str, pattern: str = bpe.SPLIT_PATTERN):
    ranks = bpe.read_ranks(ranks_file)
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: np.array(
        encoding.encode_ordinary(text or ""), tokens.TOKEN_ID_DTYPE
    ).tobytes()


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, queries.SHARD_TOKENIZER])
def test_fragment_encoding_matches_full_text_encoding(library_ids, monkeypatch, name):
    monkeypatch.setattr(tokens, "_CACHE_BYTES", 20_000)
    tokenizer_json = Path(tokens.vocabulary_file(name)).read_text(encoding="utf-8")
    assert tokens._is_fragment_safe(json.loads(tokenizer_json))
    encode = tokens.FragmentCache(tokens._build_tokenizers_encoder(tokenizer_json))
    codepoint_texts = [
        f"a{chr(codepoint)}. {chr(codepoint)} b" for codepoint in range(0x900)
    ]
    texts = (
        [text or "" for text in EDGE_CASE_TEXTS] + make_random_texts() + codepoint_texts
    )
    for start in range(0, len(texts), 500):
        batch = texts[start : start + 500]
        ids, bounds = encode(pa.array(batch))
        assert [part.tolist() for part in np.split(ids, bounds[1:-1])] == library_ids(
            name, batch
        )


def test_unsupported_pre_tokenizers_are_not_fragment_safe():
    assert not tokens._is_fragment_safe({"pre_tokenizer": {"type": "Metaspace"}})
    assert not tokens._is_fragment_safe({"pre_tokenizer": None})
    prefix_space_config = {
        "type": "ByteLevel",
        "add_prefix_space": True,
        "use_regex": True,
    }
    assert not tokens._is_fragment_safe({"pre_tokenizer": prefix_space_config})


def test_bpe_matches_tiktoken_and_round_trips(spark, ranks_file):
    long_word = "".join(random.Random(2).choices("etaoinshr", k=50_000))
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, long_word, long_word[:300], *make_random_texts()])
    )
    rows.append(rows[5])
    actual = bpe.decode(
        bpe.encode(documents(spark, rows), ranks_file), ranks_file
    ).collect()
    encode = make_tiktoken_encoder(ranks_file)
    expected = [(doc_id, encode(text), (text or "").encode()) for doc_id, text in rows]
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_bpe_supports_custom_split_pattern(spark, ranks_file):
    pattern = r"[^,]+|,"
    text = "one two, three... four's"
    (actual,) = bpe.encode(documents(spark, [(1, text)]), ranks_file, pattern).collect()
    assert actual.ids == make_tiktoken_encoder(ranks_file, pattern)(text)


def test_bpe_handles_empty_input_and_null_ids(spark, ranks_file):
    assert (
        bpe.decode(bpe.encode(documents(spark, []), ranks_file), ranks_file).collect()
        == []
    )
    null_ids_df = spark.createDataFrame([(1, None)], "doc_id long, ids binary")
    assert bpe.decode(null_ids_df, ranks_file).first().decoded == b""


def test_decode_rejects_unknown_token_id(spark, ranks_file):
    unknown_id_df = spark.createDataFrame(
        [(1, b"\xff\xff\xff\x00")], "doc_id long, ids binary"
    )
    with pytest.raises(PythonException, match="vocabulary lacks"):
        bpe.decode(unknown_id_df, ranks_file).collect()


def test_bpe_query_matches_reference_on_sample_data(spark, sample_dir, ranks_file):
    encode = make_tiktoken_encoder(ranks_file)
    expected = [
        (
            doc_id,
            len(ids) // 4,
            *(hashlib.sha256(x).hexdigest() for x in (ids, text.encode())),
        )
        for doc_id, text in read_sample_rows(sample_dir, "documents", "doc_id", "text")
        for ids in [encode(text)]
    ]
    assert sorted(
        map(tuple, queries.bpe_round_trip(spark, sample_dir).collect())
    ) == sorted(expected)
