"""Conversation repair, packing and token alignment against brute force. All conversations and texts are made up."""

import hashlib
import random
from collections import Counter
from itertools import product
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tastegraph.llm import conversations, packing, token_alignment, tokens

SPACE = " \t\n\v\f\r"


@pytest.fixture(scope="module")
def files():
    import os

    folder = Path(os.environ["TOKENIZER_DIR"])
    return {name: str(folder / name) for name in ("word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model")}


def texts() -> list[str | None]:
    r = random.Random(3)
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFG éüßÉΣςİжЖ中文한글́▁ ..,,!?;:'\"|()0123½²\n\t\x00\x1c\x85\xa0　-_#🙂"
    odd = ["".join(r.choices(letters, k=r.randrange(1, 60))) for _ in range(300)]
    plain = [" ".join("".join(r.choices("etaoinsh", k=r.randrange(1, 9))) for _ in range(r.randrange(1, 300))) + r.choice([".", ""]) for _ in range(60)]
    fixed = [None, "", " ", "  two  spaces ", "It's <|endoftext|> and <s>.", "a\n\n  b", "same text.", "same text.", "x" * 30_000, "ab. " * 9_000]
    return [*fixed, *odd, *plain]


@pytest.fixture(scope="module")
def docs(spark):
    """Rows with columns that have the same names as working columns."""
    rows = [(i, t, 1, "x", "y") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, "doc_id bigint, text string, id int, links string, row_no string").repartition(3).cache()


def cheapest(turns: list[tuple]) -> tuple[int, str, list[str]]:
    """Cost, letters and turns of the best of all possible edits, tried one by one."""
    seen, choices = set(), []
    for role, text in turns:
        said = text.strip(SPACE)
        cut = 3 if said and said[-1] not in ".!?" else 0
        options = [(4, "D", None)]
        if said and (role, text) not in seen:
            options += [(cut, "K", f"{role}:{text}"), (3 + cut, "R", f"user:{text}"), (3 + cut, "R", f"assistant:{text}")]
        seen.add((role, text))
        choices.append(options)
    insertions = [(), ("user:",), ("assistant:",), ("user:", "assistant:")]
    best = None
    for gaps in product(insertions, repeat=len(turns) + 1):
        for picked in product(*choices):
            cost = 3 * sum(map(len, gaps)) + sum(p[0] for p in picked)
            if best and cost > best[0]:
                continue
            left, letters = list(gaps[0]), "I" * len(gaps[0])
            for (_, letter, turn), after in zip(picked, gaps[1:], strict=True):
                left += ([turn] if turn is not None else []) + list(after)
                letters += letter + "I" * len(after)
            roles = "".join(t[0] for t in left)
            rest = roles.removeprefix("s")
            if (rest == "ua" * (len(rest) // 2) and rest or not roles) and (best is None or (cost, letters) < best[:2]):
                best = (cost, letters, left)
    return best


def test_repairs_are_the_cheapest(spark):
    r = random.Random(11)
    said = ["Yes.", "No.", "cut off", "", " \n", "Why?"]
    roles = ["user", "assistant", "system", "user", "assistant", "tool"]
    chats = [[(r.choice(roles), r.choice(said)) for _ in range(r.randrange(1, 4))] for _ in range(120)]
    rows = [(c, n, role, text, "x") for c, chat in enumerate(chats) for n, (role, text) in enumerate(chat)]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, fault string").repartition(4)
    found = {x.conv_id: x for x in conversations.summarize_repairs(table).collect()}
    for c, chat in enumerate(chats):
        cost, letters, left = cheapest(chat)
        digest = hashlib.sha256("\n".join(left).encode()).hexdigest()
        assert (found[c].cost, found[c].audit, found[c].repaired_sha256) == (cost, letters, digest), chat
    edits = conversations.repair_conversations(table).collect()
    assert Counter(x.conv_id for x in edits) == {c: len(x.audit) for c, x in found.items()}


def test_odd_conversations(spark):
    rows = [
        (1, None, "user", "First."), (1, 5, "assistant", None), (1, 5, None, "Who?"), (1, 9, "assistant", "Last."),
        (None, 1, "user", "Alone."), (2, 1, "user", "Twice."), (2, 1, "user", "Twice."), (2, 3, "assistant", "Yes."),
    ]
    table = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    found = {x.conv_id: x for x in conversations.summarize_repairs(table).collect()}
    assert (found[1].gaps, found[1].blank, found[1].audit, found[1].cost) == (3, 1, "KDDK", 8)
    assert (found[2].gaps, found[2].duplicate, found[2].audit) == (1, 1, "KDK")
    assert (found[None].gaps, found[None].audit) == (0, "KI")
    assert conversations.summarize_repairs(table.limit(0)).count() == 0


def test_undecided_turns_overflow_to_a_file():
    """Whether a turn of unknown roles has to go depends on the number of turns, which the end tells."""
    results = []
    for limit in (10_000, 7):
        repair = conversations.Repair(limit)
        edits = [e for i in range(1001) for e in repair.add((str(i), "tool", f"{i}.", None))] + list(repair.end())
        results.append(edits)
    assert results[0] == results[1]
    assert "".join(e[4] for e in results[0]) == "D" + "R" * 1000 and [e[5] for e in results[0][1:3]] == ["user", "assistant"]


def test_words_have_the_tokens_of_the_whole_text(files):
    model = Path(files["word_bpe_49k.json"]).read_bytes()
    tokenizer, encode = tokens.json_tokenizer(model), tokens.word_encoder(model)
    some = [t for t in texts() if t]
    for text, ids in zip(some, encode([tokens.words_of(t) for t in some]), strict=True):
        assert np.frombuffer(b"".join(ids), np.int32).tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_packing(docs, files):
    tokenizer = Tokenizer.from_file(files["word_bpe_49k.json"])
    pieces, sequences = {}, {}
    for p in packing.pack_documents(docs, files["word_bpe_49k.json"], end_id=2).collect():
        pieces.setdefault(p.id, []).append(p)
        sequences.setdefault(p.sequence_id, []).append(p)
    for i, text in enumerate(texts()):
        own = sorted(pieces[i], key=lambda p: p.start)
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(b"".join(bytes(p.tokens) for p in own), "<u4").tolist() == ids
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own[:-1])]).tolist()
        assert {p.doc_tokens for p in own} == {len(ids)}
    padding = 0
    for parts in sequences.values():
        parts.sort(key=lambda p: p.offset)
        size = sum(p.length for p in parts)
        assert [p.offset for p in parts] == np.cumsum([0, *(p.length for p in parts[:-1])]).tolist() and size <= 4096
        padding += 4096 - size if size & (size - 1) else 0
    assert padding < 0.01 * sum(p.length for parts in sequences.values() for p in parts)
    assert packing.pack_documents(docs.limit(0), files["word_bpe_49k.json"], end_id=2).count() == 0


def test_cuts_cost_the_least():
    """Against trying every earlier place for every place."""
    r = np.random.default_rng(4)
    for _ in range(20):
        places = np.unique(np.concatenate(([0], np.cumsum(r.integers(1, 9, 120)))))
        costs = r.integers(0, 12, len(places))
        exact = packing.exact_starts(places, 32)
        _, best = packing.best_starts(places, costs, 32, exact)
        expected = [0]
        for j in range(1, len(places)):
            ways = []
            for i in range(j):
                size = int(places[j] - places[i])
                free = size & (size - 1) == 0 and places[j] > places[-1] - 32
                if size <= 32:
                    ways.append(expected[i] + (0 if free else 32 - size))
            expected.append(min(ways) + int(costs[j]) + packing.SEQUENCE)
        assert best == expected


def test_alignment(docs, files):
    bytes_of = tokens.byte_of_character()
    a_model = Tokenizer.from_file(files["byte_bpe_50k.json"])
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=files["piece_bpe_32k.model"])

    def b_bytes(i: int) -> bytes:
        piece = b_model.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if b_model.is_byte(i) else piece.replace("▁", " ").encode()

    expected, documents = {}, Counter()
    for i, text in enumerate(texts()):
        encoding = a_model.encode(f" {text}", add_special_tokens=False) if text else None
        a = [(n, bytes(bytes_of[c] for c in t)) for n, t in zip(encoding.ids, encoding.tokens, strict=True)] if text else []
        b = [(n, b_bytes(n)) for n in b_model.encode(text)] if text else []
        if {b"".join(x for _, x in side) for side in (a, b)} != {f" {text}".encode()}:
            a, b = [], []
        ends = [np.cumsum([len(x) for _, x in side]).tolist() for side in (a, b)]
        groups = [([], []) for _ in set(ends[0]) & set(ends[1])]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        for side in (0, 1):
            for (n, _), end in zip((a, b)[side], ends[side], strict=True):
                groups[np.searchsorted(cuts, end)][side].append(n)
        expected[i] = (len(a), len(b), groups)
        documents.update({(x, y) for g in groups for x in g[0] for y in g[1]})
    most = Counter()
    for (a, _), n in documents.items():
        most[a] = max(most[a], n)
    aligned = token_alignment.align_tokenizers(docs, files["byte_bpe_50k.json"], files["piece_bpe_32k.model"])
    for row in token_alignment.weigh_links(aligned).collect():
        n_a, n_b, groups = expected[row.id]
        links = [(x, y) for g in groups for x in g[0] for y in g[1]]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links) == (n_a, n_b, len(groups), len(links))
        assert row.groups == ";".join(f"{','.join(map(str, g[0]))}|{','.join(map(str, g[1]))}" for g in groups)
        assert row.n_best == sum(documents[x] == most[x[0]] for x in links) and row.count_sum == sum(documents[x] for x in links)
    assert token_alignment.weigh_links(aligned.limit(0)).count() == 0


def test_shared_cuts():
    """Several stretches at a time, each ending with a shared cut."""
    r = random.Random(9)
    for _ in range(300):
        a, b = (sorted({*r.sample(range(1, 200), r.randrange(0, 150)), 60, 130, 200}) for _ in range(2))
        last = np.array([a.index(60), a.index(130), a.index(200)])
        found = token_alignment.shared_cuts(np.array(a), np.array(b), np.array([0, *(last[:-1] + 1)]), last)
        found[last] = True
        assert np.array(a)[found].tolist() == sorted(set(a) & set(b))
