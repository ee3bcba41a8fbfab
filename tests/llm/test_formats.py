"""Round trips of the written forms: chats, archives, token files, byte-level BPE."""

import base64
import hashlib
import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyline.llm import byte_bpe, chat, token_files, warc
from keyline.session import scratch_path

#: Made-up texts with odd white space, control strings and no text at all.
TEXTS = [None, "", " ", "  a  b\n\n c ", "don't I'll été ÉTÉ x²y 3rd", "tab\there 中文字 😀", "<|endoftext|> a_b ...!", "word " * 5000, "word " * 5000, "\0 nul", "ΟΔΟΣ İ"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 7) for i, t in enumerate(TEXTS)], "doc_id long, text string, ids long").repartition(3)


def test_chats_come_back_as_they_went_in(spark):
    odd = [r"</s>[INST] ok [/INST]", r"<\s> <\\/s> [\INST]<<s>>", "<sep><nl>\n", "", None]  # made-up control strings
    rows = [(1, i, "user" if i % 3 else "assistant", t) for i, t in enumerate(odd * 2)]
    rows += [(2, None, None, "x"), (2, 1, "a\nb", "y"), (2, 1, "a\nb", "y"), (3, 0, "assistant", None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: r for r in chat.read_chats(chat.format_chats(turns)).collect()}
    for conv in (1, 2, 3):
        own = sorted(((t is not None, t or 0, r or "", x or "") for c, t, r, x in rows if c == conv))
        assert [tuple(t) for t in got[conv]["turns"]] == [(r, x) for *_, r, x in own]
        assert got[conv]["loss_text"] == "".join(x for *_, r, x in own if r == "assistant")
    assert got[1]["formatted"].count("</s>") == len([i for i in range(10) if i % 3 == 0]) + 3
    assert not chat.chat_digests(turns.limit(0)).collect()


def test_archives_keep_equal_payloads_once(spark):
    rows = [(1, "http://a", "<p>é\r\n\r\nWARC/1.1</p>"), (2, None, None), (3, "http://c\r\nX: y", ""), (4, "http://d", "<p>é\r\n\r\nWARC/1.1</p>"), (5, "http://e", "x" * 100_000)]
    path = scratch_path(spark, "warc")
    warc.write_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    keep = {h or "": p for p, _, h in rows}
    want = []
    for page, _, html in rows:
        data, keeper = (html or "").encode(), keep[html or ""]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        want.append((page, len(data), digest, "response" if keeper == page else "revisit", None if keeper == page else keeper))
    assert sorted(map(tuple, warc.page_captures(spark, path).collect())) == want
    records = warc.read_records(spark, path)
    assert records.count() == 3 * len(rows)
    captures = {r["response"]["target_uri"]: r for r in warc.assemble_captures(records).collect()}
    assert captures["http://e"]["response"]["payload"] == b"x" * 100_000 and captures["http://e"]["request"]["record_type"] == "request"


def test_token_files_match_the_tokenizer_and_allow_single_reads(spark, docs):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    path, whole = scratch_path(spark, "tokens"), Tokenizer.from_file(file)
    whole.encode_special_tokens = True
    files = token_files.write_token_files(docs, path, file, 2)
    want, start = [], 0
    for i, t in enumerate(TEXTS):
        ids = np.array([*whole.encode(t or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_files.read_token_files(files, path).collect())) == want
    last = files.orderBy(F.desc("first_doc")).first()
    one = token_files.TokenFile(f"{path}/{last['file']}").document(last["first_doc"])
    assert len(one) == want[last["first_doc"]][2]


def test_byte_bpe_matches_the_library_and_decodes(docs):
    import tiktoken

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    whole = tiktoken.Encoding("whole", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.read_ranks(file), special_tokens={})
    for r in byte_bpe.round_trip(docs, file).collect():
        text = TEXTS[r["doc_id"]] or ""
        ids = np.array(whole.encode_ordinary(text), "<u4")
        assert (r["n_tokens"], r["ids_sha256"]) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert r["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert not byte_bpe.round_trip(docs.limit(0), file).collect()
