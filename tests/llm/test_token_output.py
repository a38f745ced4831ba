import io
import os
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from linkrank.llm import token_output
from linkrank.llm.token_files import BLOCK_IDS, ShardReader, ShardWriter, pack, unpack
from linkrank.llm.token_output import TokenizerConfig, read_token_ids, write_token_ids
from linkrank.plans.settings import overridden
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text


def vocabulary(name="word_bpe_49k.json"):
    return TokenizerConfig(
        f"{os.environ['TOKENIZER_DIR']}/{name}", 2, name.startswith("word")
    )


@pytest.mark.parametrize("bits", [1, 7, 15, 16, 17, 31, 32])
def test_bit_packing_is_dense_and_lsb_first(bits):
    ids = np.random.default_rng(bits).integers(2**bits, size=130, dtype=np.uint32)
    packed = pack(ids, bits)
    expected = sum(value << bits * i for i, value in enumerate(ids.tolist()))
    assert packed == expected.to_bytes(192 * bits // 8, "little")
    assert unpack(packed, bits)[:130].tolist() == ids.tolist()


@pytest.mark.parametrize("count", [2 * BLOCK_IDS, 2 * BLOCK_IDS + 77])
def test_shard_reader_supports_random_access(count):
    ids = np.random.default_rng(0).integers(2**13, size=count, dtype=np.uint32)
    buffer = io.BytesIO()
    writer = ShardWriter(buffer, 13)
    writer.add(pa.array([5, None]), ids[:1000], np.array([1, 999]))
    writer.add(pa.array([-7]), ids[1000:], np.array([count - 1000]))
    writer.finish()
    reader = ShardReader(buffer)
    assert reader.doc_ids.to_pylist() == [5, None, -7]
    assert np.array_equal(reader.document(1), ids[1:1000])
    for start, stop in [
        (0, 0),
        (0, count),
        (BLOCK_IDS - 3, BLOCK_IDS + 70),
        (count - 1, count),
    ]:
        assert np.array_equal(reader.ids(start, stop), ids[start:stop])
    with pytest.raises(IndexError):
        reader.ids(0, count + 1)
    with pytest.raises(ValueError, match="not a complete file"):
        ShardReader(io.BytesIO(buffer.getvalue()[:-1]))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_written_token_ids_match_tokenizer_output(spark, tmp_path, name):
    texts = [
        *(generate_text(seed, 60) for seed in range(60)),
        *EDGE_CASE_TEXTS,
        generate_text(1, 80_000),
    ]
    rows = list(enumerate(texts, -5))
    rows = [*rows[:3], rows[2], *rows[3:], (None, "without an id")]
    small_batch_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "4",
    }
    with overridden(spark, small_batch_conf):
        docs = documents(spark, rows[::-1])
        manifest = write_token_ids(
            docs, f"{tmp_path}/ids", vocabulary(name), shard_bytes=1000
        )
    assert manifest.count() > 8
    # Simulate a partial file left by a lost executor.
    Path(tmp_path, "ids", "tokens-0000000-00000-999999.bin").write_bytes(b"half a file")

    tokenizer = Tokenizer.from_file(vocabulary(name).path)
    encoded_docs = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for _, text in rows
    ]
    offsets = accumulate(map(len, encoded_docs[:-1]), initial=0)
    expected = [
        (row[0], offset, len(ids), ids)
        for row, offset, ids in zip(rows, offsets, encoded_docs, strict=True)
    ]
    actual = read_token_ids(spark, f"file://{tmp_path}/ids").collect()
    assert sorted(map(tuple, actual), key=lambda row: row[1]) == expected


def test_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(token_output, "_REMEMBERED_BYTES", 2000)
    encoder = token_output._CachingEncoder(
        Path(vocabulary().path).read_text(encoding="utf-8")
    )
    for seed in range(6):
        texts = pa.array([generate_text(seed, 200), "", generate_text(seed + 1, 200)])
        for actual, expected in zip(
            encoder.by_word(texts), encoder.by_text(texts), strict=True
        ):
            assert np.array_equal(actual, expected)


def test_per_word_encoding_matches_full_text_encoding_on_random_characters():
    fragments = [
        *"aZsé1.,!?':<|> \t\x1c\x85\xa0\u0301\u2003Σßİ語😀",
        "'ll",
        "<|endoftext|>",
    ]
    rng = np.random.default_rng(0)
    texts = pa.array(
        ["a~b ~ ~~", *("".join(rng.choice(fragments, 12)) for _ in range(5000))]
    )
    encoder = token_output._CachingEncoder(
        Path(vocabulary().path).read_text(encoding="utf-8")
    )
    for actual, expected in zip(
        encoder.by_word(texts), encoder.by_text(texts), strict=True
    ):
        assert np.array_equal(actual, expected)


def test_empty_input_writes_empty_corpus_and_rejects_overwrite(spark, tmp_path):
    write_token_ids(documents(spark, []), f"{tmp_path}/ids", vocabulary())
    assert read_token_ids(spark, f"{tmp_path}/ids").count() == 0
    with pytest.raises(FileExistsError):
        write_token_ids(documents(spark, []), f"{tmp_path}/ids", vocabulary())
