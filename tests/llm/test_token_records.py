import struct
import zlib
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyloft.llm import encoding, queries, record_files, token_records
from tallyloft.llm.encoding import Encoder
from tallyloft.llm.record_files import DamagedRecord, RecordWriter
from tallyloft.llm.token_records import read_token_records, unframe, write_token_records
from tests.llm import prose
from tests.support import assert_rows, collect_tuples

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　.,!'<7é🎁",
    "\n\n",
    "'s",
    "the",
    "<|endoftext|>",
]
texts = st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join)


@pytest.fixture(scope="module")
def encode(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize(
    ("name", "memory"),
    [
        ("byte_bpe_50k.json", 100_000),
        ("byte_bpe_50k.json", 50),
        ("word_bpe_49k.json", 50),
    ],
)
def test_piecewise_encoding_matches_full_text_encoding(
    tokenizer_file, monkeypatch, name, memory
):
    monkeypatch.setattr(encoding, "REMEMBERED_PIECES", memory)
    monkeypatch.setattr(encoding, "REMEMBERED_IDS", memory)
    tokenizer_json = Path(tokenizer_file).with_name(name).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = Encoder(tokenizer_json)

    @settings(max_examples=300, deadline=None, database=None, derandomize=True)
    @given(st.lists(texts, min_size=1, max_size=8))
    def assert_encodings_match(batch):
        actual = encoder.encode(pa.array(batch, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in batch
        ]
        assert [ids.tolist() for ids in actual] == expected

    assert_encodings_match()


def test_encoder_matches_tokenizer_on_european_characters(tokenizer_file, encode):
    text = " ".join(f"a{chr(code_point)}s" for code_point in range(0x530))
    encoder = Encoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    assert [*encoder.encode(pa.array([text]))[0].tolist(), 0] == encode(text)


def test_sample_documents_round_trip(spark, sample_dir, sample_texts, encode):
    expected, token_offset = [], 0
    for doc_id, text in sorted(sample_texts.items()):
        ids = encode(text)
        expected.append(
            (
                doc_id,
                token_offset,
                len(ids),
                zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)),
            )
        )
        token_offset += len(ids)
    assert_rows(queries.token_output(spark, sample_dir), expected)


def test_edge_case_rows_round_trip(documents, tokenizer_file, encode, tmp_path):
    valid_rows = [
        (-1, None),
        (2, ""),
        (3, "a"),
        (3, "b"),
        (3, "b"),
        (4, prose.text(60_000, "long")),
    ]
    docs_df = documents([*reversed(valid_rows), (None, "no id")])
    index_df = write_token_records(docs_df, str(tmp_path), tokenizer_file)
    ids = [encode(text) for _, text in valid_rows]
    expected = list(
        zip(
            (doc_id for doc_id, _ in valid_rows),
            accumulate(map(len, ids), initial=0),
            ids,
        )
    )
    assert (
        sorted(collect_tuples(read_token_records(index_df, str(tmp_path)))) == expected
    )


def test_records_are_written_sorted_and_can_be_read_shuffled(
    documents, settings, tokenizer_file, encode, tmp_path
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    texts = {n * 37 % 200: prose.text(n % 9, n) for n in range(200)}
    output_dir = str(tmp_path)
    index_df = write_token_records(
        documents(texts.items()), output_dir, tokenizer_file, file_bytes=500
    )

    content = b"".join(map(Path.read_bytes, sorted(tmp_path.glob("records/*"))))
    records = []
    while content:
        size = struct.unpack_from("<Q", content)[0] + 16
        payload = unframe(content[:size])
        content = content[size:]
        doc_id, _, *ids = struct.unpack(f"<qB{(len(payload) - 9) // 2}H", payload)
        records.append((doc_id, sum(len(row[2]) for row in records), ids))
    assert [(record_id, ids) for record_id, _, ids in records] == [
        (n, encode(texts[n])) for n in range(200)
    ]

    shuffled, same_seed, other_seed = (
        collect_tuples(read_token_records(index_df, output_dir, seed))
        for seed in (1, 1, 2)
    )
    assert shuffled == same_seed != other_seed
    assert shuffled != sorted(shuffled) == sorted(other_seed) == records


def test_empty_table_round_trips(documents, tokenizer_file, tmp_path):
    index_df = write_token_records(documents([]), str(tmp_path), tokenizer_file)
    assert_rows(read_token_records(index_df, str(tmp_path)), [])


def test_unframe_rejects_corrupt_or_truncated_records():
    record = token_records.frame(b"payload")
    assert unframe(record) == b"payload"
    for i in range(len(record)):
        for corrupted in (
            record[:i],
            record[:i] + bytes([record[i] ^ 1]) + record[i + 1 :],
        ):
            with pytest.raises(DamagedRecord):
                unframe(corrupted)


def test_record_writer_is_atomic_and_idempotent_across_retries(tmp_path, monkeypatch):
    task_context = SimpleNamespace(partitionId=lambda: 3)
    monkeypatch.setattr(
        record_files, "TaskContext", SimpleNamespace(get=lambda: task_context)
    )
    (tmp_path / "records").mkdir()

    def run_task_attempt(should_fail):
        with RecordWriter(f"file:{tmp_path}", ".bin", 100, lambda name: b"") as writer:
            writer.add(b"record")
            if should_fail:
                raise OSError("lost the executor")

    with pytest.raises(OSError):
        run_task_attempt(should_fail=True)
    assert not list(tmp_path.glob("records/part-*"))
    run_task_attempt(should_fail=False)
    run_task_attempt(should_fail=False)
    assert [path.read_bytes() for path in tmp_path.glob("records/part-*")] == [
        b"record"
    ]
