"""Token counts, packing and chat formatting."""

from __future__ import annotations

import hashlib
import os

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from scorelens.llm import chat, packing, tokens


def test_token_counts_equal_the_library(docs, no_docs, texts, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    got = {r.doc_id: tuple(r)[1:] for r in tokens.count_tokens(docs, path, limit=100).collect()}
    for i, t in texts.items():
        n = len(library.encode(t or "", add_special_tokens=False).ids)
        assert got[i] == (len((t or "").encode()), n, n > 100), t
    assert tokens.count_tokens(no_docs, path).count() == 0


def test_packing_is_a_round_trip(docs, no_docs, texts, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = packing.pack_documents(docs, path, capacity=256).collect()
    whole = {i: b"" for i in texts}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(whole[r.doc_id]) // 4 and r.length == len(r.ids) // 4
        whole[r.doc_id] += bytes(r.ids)
    for i, t in texts.items():
        assert np.frombuffer(whole[i], "<u4").tolist() == [*library.encode(t or "", add_special_tokens=False).ids, 0]
    filled: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 256
    assert packing.pack_documents(no_docs, path).count() == 0


def test_the_fullest_bin_closes_first():
    bins = packing.OpenBins(10, 2)
    assert [bins.place(n) for n in (6, 8, 7, 4, 3)] == [(0, 0), (1, 0), (2, 0), (0, 6), (2, 7)]


def test_packing_leaves_little_room_unused(spark, tokenizer_dir):
    # Made-up documents of very uneven length; two percent above the total is as few sequences as can be asked for.
    rng = np.random.default_rng(4)
    rows = [(i, "a " * int(n)) for i, n in enumerate(np.minimum(rng.lognormal(5, 1.2, 6000), 3000))]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1)
    packed = packing.pack_documents(docs, os.path.join(tokenizer_dir, "word_bpe_49k.json"))
    got = packed.agg(F.countDistinct("sequence_id").alias("sequences"), F.sum("length").alias("tokens")).first()
    assert got.tokens / 2048 <= got.sequences <= 1.02 * got.tokens / 2048 + 1


def test_chat_digests_match_plain_strings(spark):
    # Made-up turns with characters that the template escapes.
    turns = [("user", "hi & <b>"), ("assistant", "é </turn> 1"), ("user", ""), ("assistant", "\\n &amp; 😀")]
    rows = [(5, k, role, text) for k, (role, text) in enumerate(turns)]
    formatted = chat.format_chats(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"))
    got, loss = chat.chat_digest(formatted).first(), "".join(text for role, text in turns if role == "assistant")
    assert got.n_turns == 4 and got.loss_chars == len(loss) and got.formatted_chars == len(formatted.first().formatted)
    assert got.turns_sha256 == hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest()
    assert got.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()


def test_chats_read_back(spark):
    # Made-up turns that hold the template's own marks.
    rows = [
        (1, 0, "user", "</turn>\n<turn assistant>&lt;"), (1, 1, "assistant", "a & b"), (1, 1, "assistant", "a & b"),
        (2, None, None, None), (2, 3, "a>b&gt;", "\\ é"), (3, 0, "assistant", ""),
    ]
    conversations = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    formatted = chat.format_chats(conversations)
    got = {r.conv_id: [tuple(t) for t in r.turns] for r in formatted.select("conv_id", chat.parse(F.col("formatted")).alias("turns")).collect()}
    assert got == {
        1: [("user", "</turn>\n<turn assistant>&lt;"), ("assistant", "a & b"), ("assistant", "a & b")],
        2: [("", ""), ("a>b&gt;", "\\ é")], 3: [("assistant", "")],
    }
    assert {r.conv_id: r.loss_chars for r in chat.chat_digest(formatted).collect()} == {1: 10, 2: 0, 3: 0}
    assert chat.format_chats(conversations.limit(0)).count() == 0


def test_events_fold_into_final_messages(spark):
    # A made-up log: a streamed answer, an edit of the question, and a new answer that discards what followed.
    log = [
        (1, "post", 1, "user", "helo"), (2, "delta", 2, "assistant", "Hi"), (3, "delta", 2, "assistant", " you"),
        (4, "post", 3, "user", "bye"), (5, "edit", 1, "user", "hello"), (6, "regenerate", 2, "assistant", None),
        (7, "delta", 2, "assistant", "Good "), (8, "delta", 2, "assistant", "day"), (9, "post", 4, "user", "thanks"),
    ]
    events = spark.createDataFrame([(1, *e) for e in log], "conv_id int, seq bigint, event string, message_id int, role string, text string")
    got = [(r.role, r.text) for r in chat.fold_events(events).orderBy("seq").collect()]
    assert got == [("user", "hello"), ("assistant", "Good day"), ("user", "thanks")]
