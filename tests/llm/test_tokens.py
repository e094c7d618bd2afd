"""Token files, alignments and resampling against plain versions of the same results."""

import hashlib
import math
import os
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from footfall.llm import alignment, resampling, subwords, token_files

FOLDER = os.environ.get("TOKENIZER_DIR", "")
WORDS, BYTES, PIECES = (os.path.join(FOLDER, name) for name in ("word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"))
needs_files = pytest.mark.skipif(not os.path.exists(WORDS), reason="needs the tokenizer files")

TEXTS = [
    None, "", " ", "  x  ", "It's THE end. It's the END!", "naïve ΟΔΟΣ ß\r\nline;\r\n", "a\x1cb\x1f !\x1c. c", "<|endoftext|> <s> </s>", "日本語 123　½",
    "😀👍🏽 𓀀𓀁 𓀂", "\x00 q\t\n", "a▁b", "\xa0a\xa0 b c \xa0", "x" * 5000, "we'll they've I'm 's  'd", "the end of the text, the end of the line\n\n \n" * 40, "the end", "the end",
    "one space at the end ", "the end ", "b▁ \x85\xad c", "\x85\xad",
]


@pytest.mark.parametrize("bits", [1, 5, 16, 17, 31, 32])
def test_packed_ids_come_back(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1000).astype(np.uint32)
    for size in (0, 1, 64, 65, 1000):
        packed = token_files.pack(ids[:size], bits)
        assert len(packed) == -(-size // 64) * 8 * bits
        assert token_files.unpack(packed, bits, size).tolist() == ids[:size].tolist()


@needs_files
@pytest.mark.parametrize("path", [WORDS, BYTES])
def test_token_files_hold_every_document_in_order(documents, tmp_path, monkeypatch, path):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_files, "BLOCK", 128)
    monkeypatch.setattr(token_files, "FILE_IDS", 300)
    rows = [*enumerate(TEXTS, 100), (7, "the first"), (None, "no id"), (100, None)]
    files = token_files.write_token_files(documents(rows), path, str(tmp_path), end_id=2)
    assert files.count() > 2
    found = sorted(token_files.read_token_files(files, with_ids=True).collect(), key=lambda r: r.start)
    reference, start = Tokenizer.from_file(path), 0
    assert len(found) == len(rows)
    for row, (doc_id, text) in zip(found, sorted(rows, key=lambda r: (r[0] is not None, r[0]))):
        ids = reference.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.doc_id, row.start, row.n_tokens, row.ids) == (doc_id, start, len(ids), ids), text
        assert row.ids_crc32 == crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


@needs_files
def test_token_files_of_an_empty_table(documents, tmp_path):
    files = token_files.write_token_files(documents([(1, "a")]).where("doc_id is null"), WORDS, str(tmp_path), end_id=2)
    assert files.count() == 0 and token_files.read_token_files(files).count() == 0


@needs_files
def test_words_that_leave_the_memory_are_encoded_again(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(token_files, "CACHED_WORDS", 3)
    encoder = token_files.TextEncoder(open(WORDS, encoding="utf-8").read())
    first = encoder.encode(pa.array(["one two three four five", "two"]))
    for text in ("six seven eight nine", "two ten", "eleven twelve thirteen"):
        encoder.encode(pa.array([text]))
    again = encoder.encode(pa.array(["one two three four five", "two"]))
    assert [a.tolist() for a in first] == [a.tolist() for a in again]


@needs_files
def test_frequent_words_come_from_all_texts(documents):
    letters = "abcdefghijklmnopqrstuvwxyz"
    once = ["".join(letters[i // 26**k % 26] for k in range(4)) for i in range(40_000)]
    twice = once[::4000]
    with open(WORDS, encoding="utf-8") as file:
        rules = subwords.Subwords(file.read())
    assert subwords.frequent_words(documents([*enumerate(once + twice)]), rules, words=len(twice)) == sorted(twice)


def _plain_alignment(texts):
    """Token ids, groups and links of every text from the two libraries and the bytes of their tokens."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    one, other = Tokenizer.from_file(BYTES), SentencePieceProcessor(model_file=PIECES)
    one.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}

    def piece(i):
        name = other.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if other.is_byte(i) else name.replace("▁", " ").encode()

    for text in texts:
        whole = (" " + (text or "")).encode()
        a = [(i, bytes(letters[c] for c in one.id_to_token(i))) for i in one.encode(whole.decode(), add_special_tokens=False).ids]
        b = [(i, piece(i)) for i in other.encode(text or "")]
        if not text or any(b"".join(data for _, data in side) != whole for side in (a, b)):
            yield [], [], [], []
            continue
        spans = []
        for side in (a, b):
            ends = np.cumsum([len(data) for _, data in side]).tolist()
            spans.append([(i, end - len(data), end) for (i, data), end in zip(side, ends)])
        links = [(i, j) for i, start, end in spans[0] for j, begin, stop in spans[1] if begin < end and start < stop]
        groups, last = [], 0
        for cut in sorted({s[2] for s in spans[0]} & {s[2] for s in spans[1]}):
            groups.append("|".join(",".join(str(i) for i, _, end in side if last < end <= cut) for side in spans))
            last = cut
        yield spans[0], spans[1], groups, links


@needs_files
def test_alignment_equals_the_plain_one(documents, monkeypatch):
    monkeypatch.setattr(alignment, "CHUNK", 50)
    found = alignment.align_tokens(documents([*enumerate(TEXTS), (None, "the end")]), BYTES, PIECES, "doc_id", "size").collect()
    plain = list(_plain_alignment([*TEXTS, "the end"]))
    counts = Counter(link for *_, links in plain for link in links)
    most = Counter()
    for (_, second), n in counts.items():
        most[second] = max(most[second], n)
    assert len(found) == len(plain) and {r.size for r in found} == {"b"}
    for row in found:
        a, b, groups, links = plain[-1 if row.doc_id is None else row.doc_id]
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        best = sum(counts[link] == most[link[1]] for link in links)
        expected = len(a), len(b), len(groups), len(links), digest, best, sum(counts[link] for link in links)
        assert tuple(row)[2:] == expected, row.doc_id


@needs_files
def test_alignment_of_an_empty_table(documents):
    assert alignment.align_tokens(documents([(1, "a")]).where("doc_id is null"), BYTES, PIECES, "doc_id").count() == 0


def _plain_runs(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)
    return len(words), [crc32(x.encode()) % 10_000 for x in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def test_resampling_equals_the_plain_one(documents, monkeypatch):
    monkeypatch.setattr(resampling, "SLICE", 40)  # texts are cut between words
    rng = np.random.default_rng(5)
    vocabulary = ["Apple", "pear", "plum,", "É1", "x-y", "über", "Zoo", "日本", "42"]
    rows = [(i, " ".join(rng.choice(vocabulary[i % 3 :], rng.integers(0, 60)))) for i in range(300)]
    rows += [*enumerate(TEXTS, 1000), (None, "pear " * 30), (5000, "plum " * 30), (5001, "plum " * 30)]
    target = ["pear plum pear", "PLUM plum", None, ""]
    found = resampling.resample(documents(rows), documents([(i, t) for i, t in enumerate(target)]), "doc_id", "row").collect()

    runs = {doc_id: _plain_runs(text) for doc_id, text in rows}
    corpus, wanted = Counter(x for _, own in runs.values() for x in own), Counter(x for text in target for x in _plain_runs(text)[1])
    s_all, t_all = sum(corpus.values()) + 10_000, sum(wanted.values()) + 10_000
    scores = {}
    for doc_id, (words, own) in runs.items():
        gains = [math.floor(1000 * math.log((wanted[x] + 1) * s_all / ((corpus[x] + 1) * t_all))) for x in own]
        weight = sum(gains) // len(gains) if gains else 0
        digits = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        scores[doc_id] = len(own), weight, weight + math.floor(-1000 * math.log(-math.log((digits + 0.5) / 2**32)))
    enough = [doc_id for doc_id, (words, _) in runs.items() if words >= 20]
    best = sorted(enough, key=lambda i: (-scores[i][2], i is None, i))[: len(enough) // 4]
    ranks = {doc_id: rank for rank, doc_id in enumerate(best, 1)}
    assert {r.doc_id: tuple(r)[2:] for r in found} == {i: (*own, ranks.get(i)) for i, own in scores.items()}
    assert len(found) == len(rows) and len(ranks) > 30


def test_repeated_rows_and_empty_tables_are_resampled(documents):
    empty = documents([(1, "a")]).where("doc_id is null")
    same = documents([(1, "word " * 20)] * 8)
    assert sorted(str(r["rank"]) for r in resampling.resample(same, empty, "doc_id").collect()) == ["1", "2", *["None"] * 6]
    assert resampling.resample(empty, same, "doc_id").count() == 0
