"""Token ids, packing and token files against the tokenizer applied to whole texts."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerline.llm import tokens
from ledgerline.llm.packing import pack, plan_sequences, token_pieces
from ledgerline.llm.token_files import read_checksums, read_metadata, write_token_files
from ledgerline.llm.tokens import encoder, vocabulary_path
from ledgerline.session import fresh_dir
from tests.llm import odd_rows

SIGNS = st.text(st.sampled_from("ab Zé×ñ'1.,*…\n\t\r\x0b\x1c\u0085  　<|>"), max_size=30)
MARKED = st.lists(SIGNS | st.sampled_from(["<|endoftext|>", "<|endof", "text|>"]), max_size=6).map("".join)
TOKENIZER = Tokenizer.from_file(vocabulary_path())


def whole(texts: list) -> list[list[int]]:
    return [e.ids for e in TOKENIZER.encode_batch(
        [t or "" for t in texts], add_special_tokens=False)]


@settings(max_examples=300, deadline=None)
@given(st.lists(SIGNS | MARKED | st.none(), max_size=6))
def test_pieces_encode_like_whole_texts(texts):
    got = []
    for _, ids, offsets in encoder(vocabulary_path()).encode(pa.array(texts, pa.string())):
        got += [ids[a:b].tolist() for a, b in zip(offsets[:-1], offsets[1:])]
    assert got == whole(texts)


def test_an_added_token_in_a_text_gets_its_id():
    [(_, ids, _)] = encoder(vocabulary_path()).encode(pa.array(["a <|endoftext|> b", "<|endof", "text|>"]))
    assert ids.tolist() == sum(whole(["a <|endoftext|> b", "<|endof", "text|>"]), [])
    assert ids.tolist()[2] == 50256


def test_remembered_ids_of_long_pieces_stay_bounded(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED", 1000)
    monkeypatch.setattr(tokens, "MAX_IDS", 4000, raising=False)
    mine = tokens.Encoder(vocabulary_path())
    mine.memory = tokens.Memory(1000)
    for i in range(40):
        text = "".join(chr(0x4E00 + (i * 7919 + k * k) % 20_000) for k in range(300))  # made up
        [(_, ids, _)] = mine.encode(pa.array([text]))
        assert ids.tolist() == whole([text])[0]
    assert mine.memory.n_ids < 6000


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_packed_pieces_cover_every_id_once(spark):
    docs = odd_rows.documents(spark).where("doc_id is not null").dropDuplicates()
    rows = docs.collect()
    ids = {r.doc_id: x + [0] for r, x in zip(rows, whole([r.text for r in rows]))}
    pieces = pack(token_pieces(docs)).collect()
    places: dict = {}
    for p in pieces:
        assert bytes(p.ids) == np.array(ids[p.doc_id][p.start:p.start + p.length], "<u4").tobytes()
        places.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert sum(p.length for p in pieces) == sum(map(len, ids.values()))
    for spans in places.values():
        ends = np.cumsum([n for _, n in sorted(spans)])
        assert [at for at, _ in sorted(spans)] == [0, *ends[:-1]] and ends[-1] <= 1024


def test_packing_no_documents(spark):
    assert pack(token_pieces(odd_rows.empty(spark))).count() == 0


@pytest.mark.parametrize("n", [1, 40, 3000])
def test_plan_meets_demand_with_little_padding(n):
    demand = np.bincount(np.random.default_rng(n).integers(1, 129, n), minlength=129)
    held = np.zeros(129, int)
    plan = plan_sequences(demand)
    for pattern, times in plan:
        assert sum(size * copies for size, copies in pattern) <= 128
        for size, copies in pattern:
            held[size] += copies * times
    assert (held == demand).all()
    assert sum(times for _, times in plan) <= 1.02 * (demand * np.arange(129)).sum() / 128 + 10


def test_token_files_round_trip(spark):
    docs = odd_rows.documents(spark).where("doc_id is not null").dropDuplicates()
    rows = sorted(docs.collect(), key=lambda r: r.doc_id)
    path = fresh_dir(spark, "token-file-test")
    write_token_files(docs, path)
    want, start = [], 0
    for r, ids in zip(rows, whole([r.text for r in rows])):
        want.append((r.doc_id, start, len(ids) + 1, crc(ids + [2])))
        start += len(ids) + 1
    assert sorted(map(tuple, read_checksums(spark, path).collect())) == want
    assert sorted((r.doc_id, r.start, r.n_tokens) for r in read_metadata(
        spark, path).collect()) == [w[:3] for w in want]
