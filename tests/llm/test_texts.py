"""Text operators against plain Python over small texts made up for these tests."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from corpus_pipeline import drop_near_duplicates
from plantwatch.llm import toxicity
from plantwatch.llm.chat import INSERT, MERGE, MERGE_OTHER, RELABEL, format_chats, repair
from plantwatch.llm.components import components
from plantwatch.llm.mixing import mix_sources, take_copies
from plantwatch.llm.near_duplicates import near_duplicates
from plantwatch.llm.notices import find_notices, scan_notices
from plantwatch.llm.packing import pack_documents
from plantwatch.llm.repeats import cut_repeats, remove_repeats
from plantwatch.llm.token_files import TokenFile, read_token_files, write_token_files
from plantwatch.llm.tokens import WordTokenizer

WORDS = [f"w{k}" for k in range(400)]
ODD = [(900, None), (901, ""), (902, " \n\t "), (903, "one"), (904, "one two"), (None, "no id here"), (905, "É ß 漢字  x"), (905, "again")]


def _texts(n: int, seed: int = 1) -> list[tuple]:
    """Random documents; some are edited copies, some share a passage."""
    rng = random.Random(seed)
    passage, out = rng.choices(WORDS, k=60), []
    for k in range(n):
        if k % 4 == 1:
            words = out[k - 1][1].split()
            for _ in range(rng.randrange(4)):
                words[rng.randrange(len(words))] = rng.choice(WORDS)
        else:
            words = rng.choices(WORDS, k=rng.randrange(25, 150))
            if k % 4 == 2:
                at = rng.randrange(len(words))
                words[at:at] = passage[rng.randrange(20):]
        out.append((k, " ".join(words)))
    return out


@pytest.fixture(scope="module")
def rows():
    base = _texts(120)
    return [*base, base[7], (500, base[3][1]), *ODD, (906, "long " * 30_000)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The rows with columns whose names the operators use themselves."""
    full = [(i, t, f"s{k % 3}" if k % 7 else None, k, "x") for k, (i, t) in enumerate(rows)]
    return spark.createDataFrame(full, "doc_id long, text string, source string, score int, id string").repartition(3)


def test_near_duplicates_match_all_pairs(docs, rows):
    sets: dict = {}
    for i, t in rows:
        w = (t or "").lower().encode().split()
        grams = {tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
        sets.setdefault(i, []).append(grams)
    group = {i: i for i in sets if i is not None}
    for a, b in itertools.combinations(sorted(group), 2):
        if any(x and y and 100 * len(x & y) >= 85 * len(x | y) for x in sets[a] for y in sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = {k: new if v == old else v for k, v in group.items()}
    got = near_duplicates(docs, shingle=3, percent=85).collect()
    assert len(got) == len(rows)
    assert all(r.component_id == group.get(r.doc_id) and r.kept == (None if r.doc_id is None else r.doc_id == group[r.doc_id]) for r in got)
    assert sum(r.kept is False for r in got) > 10


def test_different_texts_under_one_id_are_judged_each_by_itself(spark):
    a, b, c, d = (" ".join(f"{x}{k}" for k in range(100)) for x in "abcd")
    rows = [(1, a), (2, b), (2, a + " more"), (2, b), (3, c), (3, d), (None, a)]
    kept = drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, kept), key=repr) == sorted([(1, a), (2, b), (3, c), (3, d), (None, a)], key=repr)


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(1, 60)] + [(100, 99)], "a long, b long")
    assert {r.id: r.component for r in components(links).collect()} == {**{k: 1 for k in range(1, 61)}, 99: 99, 100: 99}


def test_repeats_match_every_window(docs, rows):
    seen, want = set(), {}
    named = sorted({(i, t or "") for i, t in rows if i not in (None, 905)})
    for i, t in named:
        w, cover = t.split(), set()
        for k in range(len(w) - 19):
            window = tuple(w[k:k + 20])
            if window in seen:
                cover.update(range(k, k + 20))
            seen.add(window)
        kept = " ".join(x for k, x in enumerate(w) if k not in cover)
        want[i] = (len(w), len(cover), hashlib.sha256(kept.encode()).hexdigest())
    got = [r for r in remove_repeats(docs).collect() if r.doc_id in want]
    assert len(got) == len([i for i, _ in rows if i in want])
    assert all((r.n_words, r.n_removed, r.kept_sha256) == want[r.doc_id] for r in got)
    assert cut_repeats(docs).columns == docs.columns


def test_notices(spark):
    texts = [
        (1, "Intro. ALL rights\nreserved! All rights reserved"), (2, "all rights are reserved"), (3, None), (4, "CC BY"),
        (5, "x released under a MIT license"), (6, "Licensed under the new Apache License, Version 2.0"),
        (7, "GNU General Public License"), (7, "GNU General Public License"), (8, "K general public licenseK"),
        (9, "This work is licensed under the GNU Lesser General Public License, version 3, all rights reserved " + "and more " * 20_000),
    ]
    texts = [(*t, "x", 0) for t in texts]
    got = {r.doc_id: tuple(r)[1:7] for r in scan_notices(spark.createDataFrame(texts, "doc_id long, text string, labels string, row int")).collect()}
    assert got[9][4:] == ("gpl,reserved", "gpl,lgpl,reserved")
    assert got[1] == (7, 2, 1, 4, "reserved", "reserved")
    assert got[2] == (4, 0, None, None, "", "")
    assert got[3] == (0, 0, None, None, "", "")
    assert got[4][1:5] == (1, 0, 0, "cc-by")
    assert got[6][5] == "apache"
    assert got[7][:5] == (4, 1, 1, 1, "gpl")
    assert got[8][:5] == (4, 0, None, None, "")


def test_the_best_notice_gives_the_label(spark):
    cc = "This work is licensed under a Creative Commons Attribution"
    texts = {
        f"{cc} 4.0 International License.": "cc-by",
        f"{cc}-NonCommercial-NoDerivatives 4.0 International License.": "cc-by-nc-nd",
        f"{cc}-ShareAlike 4.0 International License. All rights reserved": "cc-by-sa,reserved",
        f"{cc}-NonCommercial-ShareAlike 3.0 Unported License.": "cc-by-nc-sa",
        "Licensed under CC BY-NC-SA 4.0": "cc-by,cc-by-nc-sa",
        "This work is licensed under the GNU Lesser General Public License, version 3": "gpl,lgpl",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": "isc",
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.labels for r in scan_notices(docs).orderBy("doc_id").collect()] == list(texts.values())


def test_notices_of_any_length(spark):
    words = [f"w{k}" for k in range(200)]
    docs = spark.createDataFrame([(1, " ".join(["x", *words[:90], "new", *words[91:], "y"])), (2, " ".join(words[:100]))], "doc_id long, text string")
    (found,) = find_notices(docs, notices=(("long", " ".join(words)),)).collect()
    assert (found.doc_id, found.label, found.first_word, found.n_words) == (1, "long", 1, 200)
    assert found.score == pytest.approx(197 / 199)


def test_mix_comes_near_its_targets(docs, rows):
    mix = mix_sources(docs).collect()
    assert sorted(map(tuple, mix), key=repr) == sorted(map(tuple, mix_sources(docs).collect()), key=repr)
    assert len(mix) == len(rows) and all(0 <= r.copies <= 3 for r in mix)
    total = sum(r["size"] for r in mix)
    sources = {r.source: (r.source_size, r.target) for r in mix}
    assert sum(t for _, t in sources.values()) == pytest.approx(total)
    for source, (size, target) in sources.items():
        words = [r["size"] * r.copies for r in mix if r.source == source]
        assert target <= 3 * size + 1e-6
        assert abs(sum(words) - target) <= max(r["size"] for r in mix if r.source == source)
    assert take_copies(docs, mix_sources(docs)).count() == sum(r.copies for r in mix)


def test_mix_fills_a_source_around_huge_documents(spark):
    parts = [("a", 6000, 24), ("a", 5, 80_000), ("b", 1000, 300)]  # 844,000 words in all
    docs = spark.createDataFrame([(10_000 * n + k, s, "w " * n) for s, many, n in parts for k in range(many)], "doc_id long, source string, text string")
    mix = mix_sources(docs, weights=(70.0, 774.0)).where("source = 'a'")
    taken, target = mix.selectExpr("sum(size * copies)", "max(target)").first()
    assert target == pytest.approx(70_000)
    assert target - 24 < taken <= target + 1e-6


def test_tokenizers_give_the_ids_of_the_library():
    texts = [t or "" for _, t in ODD] + [
        "  a  b \n\n c ", "it 's  x's <|endoftext|>", "İK ΑΣ Å", "\0 a \0b", "a\n\nb\nc", "x　y  z", "don't, won't. 12,5", "é ́a",
    ]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        ours = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))
        for text in texts:
            want = ours.tokenizer.encode(text, add_special_tokens=False).ids
            assert np.frombuffer(ours.encode(text), "<u4").tolist() == want, (name, text)


def test_texts_encoded_together_have_the_ids_of_the_library():
    # Made-up texts of spaces, marks and letters that tokenizers treat in special ways.
    parts = [*" \t\n\r\x0b\x1c\0\x85\xa0\u2003\u3000'.,!_-7²½aéßɐİ漢、“’—😀\u0301", "  ", "'ll", "Word", "naïve", "42", "<|endoftext|>"]
    rng = random.Random(11)
    texts = [None, "", *("".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(5000)), "x " * 5_000_000, "end  ", "", None]
    ours = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = [np.frombuffer(x, "<u4") for x in ours.encode_all(pa.array(texts))]
    assert len(got) == len(texts) and len(got[-4]) >= 5_000_000
    for text, ids in zip(texts, got, strict=True):
        if len(text or "") < 1000:
            assert ids.tolist() == ours.tokenizer.encode(text or "", add_special_tokens=False).ids, text
    assert list(ours.encode_all(pa.array([], pa.string()))) == []


def test_different_words_are_encoded_many_at_a_time(monkeypatch):
    words = ["".join(x) for x in itertools.product("aeinotéß", repeat=4)]
    ours = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = ours.tokenizer.encode(" ".join(words), add_special_tokens=False).ids
    # No word may take a call of its own.
    for single in ("_ids", "_encode_word", "__missing__"):
        monkeypatch.setattr(WordTokenizer, single, None)
    assert [np.frombuffer(x, "<u4").tolist() for x in ours.encode_all(pa.array([" ".join(words)]))] == [want]


def test_token_files_and_packing_hold_every_id(spark, docs, rows, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    want = sorted(
        ((-1 if i is None else i), zlib.crc32(np.array(library.encode(t or "").ids + [0], "<u4").tobytes())) for i, t in rows
    )
    dictionary = write_token_files(docs, path, str(tmp_path))
    read = sorted(read_token_files(spark, str(tmp_path)).collect(), key=lambda r: r.start)
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.ids_crc32) for r in read) == want
    assert [r.start for r in read] == [0, *itertools.accumulate(r.n_tokens for r in read)][:-1]
    short = read_token_files(spark, str(tmp_path), with_ids=False)
    assert sorted(map(tuple, short.collect()), key=repr) == sorted((tuple(r)[:-1] for r in read), key=repr)
    ids = [r.doc_id for r in read if r.doc_id is not None]
    assert ids == sorted(ids)
    files = [TokenFile(f.read_bytes(), dictionary) for f in sorted(tmp_path.glob("tokens/*.txt")) if f.stat().st_size > 60]
    assert any(x is not None and zlib.crc32(x) == dict(want)[3] for x in (f.find(3) for f in files))

    pieces = pack_documents(docs, path, end_id=0, length=256).collect()
    assert sum(r.length for r in pieces) == sum(r.n_tokens for r in read)
    sequences: dict = {}
    for r in pieces:
        assert zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        parts.sort()
        assert [a for a, _ in parts] == [0, *itertools.accumulate(n for _, n in parts)][:-1]
        assert sum(n for _, n in parts) <= 256


def test_base_labels_against_a_search_for_each_phrase(spark):
    # Made-up texts of words from phrases and notices.
    rng, phrases = random.Random(8), {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
    words = "cc by nc 4 general public license lesser gnu all rights reserved mit the".split()
    texts = [" ".join(rng.choices(words, k=60)) + rng.choice(["", " GNU Lesser General Public License", " CC-BY NC 4.0"]) for _ in range(200)]
    found = scan_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in found:
        own = re.findall(r"[a-z0-9]+", texts[r.doc_id].lower())
        places = [(k, label) for p, label in phrases.items() for k in range(len(own)) if own[k:k + len(p.split())] == p.split()]
        labels = {label for _, label in places}
        assert (r.n_words, r.n_base, r.base_labels) == (len(own), len(places), ",".join(sorted(labels)))
        assert (r.first_word, r.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert labels <= set(r.labels.split(","))


def test_short_texts_fill_their_sequences(spark):
    docs = spark.createDataFrame([(k, "a " * (15 + k % 3)) for k in range(3000)] + [(k, None) for k in range(3000)], "doc_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(docs.coalesce(2), path, end_id=2, length=1024, with_ids=False).collect()
    assert len(pieces) == 6000
    filled: dict = {}
    for r in pieces:
        filled[r.sequence_id] = filled.get(r.sequence_id, 0) + r.length
    assert max(filled.values()) <= 1024
    assert sum(filled.values()) >= 0.95 * 1024 * len(filled)


def test_toxicity_learns_words_and_pairs(spark):
    rng = random.Random(5)

    def text(*more):
        words = rng.choices(WORDS, k=40) + list(more)
        rng.shuffle(words)
        return " ".join(words)

    # "grumble" counts only together with "neighbour".
    kinds = [(("foulword",), 1), (("grumble", "neighbour"), 1), (("grumble",), 0), (("neighbour",), 0), ((), 0)]
    rows = [(k, text(*kinds[k % 5][0]), kinds[k % 5][1]) for k in range(1500)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table.select("doc_id", "text"), table.where("doc_id < 1200").select("doc_id", "toxic"))
    scores = {r.doc_id: r.score for r in toxicity.score_texts(table, model).collect()}
    right = [(scores[i] >= 0.5) == bool(y) for i, _, y in rows if i >= 1200]
    assert sum(right) / len(right) > 0.95
    assert toxicity.train(table.select("doc_id", "text"), table.where("false").select("doc_id", "toxic")) is None
    assert toxicity.without_toxic(table, None).columns == table.columns


def _cheapest(roles):
    """Tries every way to treat every turn."""
    follows = {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    costs = {"": 0.0}
    for role in roles:
        new: dict = {}
        for state, cost in costs.items():
            for to in ("system", "user", "assistant"):
                change = RELABEL * (to != role)
                ways = [change] * (to in follows[state]) + [change + INSERT for x in follows[state] if to in follows[x]]
                ways += [MERGE if role == to else MERGE_OTHER] * (to == state)
                for way in ways:
                    new[to] = min(new.get(to, 1e9), cost + way)
        costs = new
    return min(costs.get("user", 1e9), costs.get("assistant", 1e9))


def test_chats_are_repaired_at_the_least_cost_in_blocks_too(spark):
    rng = random.Random(2)
    chats = {c: [rng.choice(["user", "assistant", "system", "bot"]) for _ in range(rng.randrange(1, 30))] for c in range(40)}
    assert [a for *_, a in repair(["user", "user", "assistant"])] == [(), ("merge",), ()]
    rows = [(c, k, role, f"<|user|> {k}") for c, roles in chats.items() for k, role in enumerate(roles)]
    table = spark.createDataFrame([*rows, rows[0], (None, 1, "user", "alone")], "conv_id long, turn int, role string, text string")
    whole, cut = (sorted(map(tuple, format_chats(table, n).where("conv_id is not null").collect())) for n in (1000, 4))
    assert len(whole) == len(cut) == len(rows)

    def cost(found, c):
        own = [r for r in found if r[0] == c]
        total = 0.0
        for _, _, role, new, action, _ in own:
            total += (MERGE if role == new else MERGE_OTHER) if action == "merge" else RELABEL * (role != new) + INSERT * ("after" in action)
        return total

    for c, roles in chats.items():
        assert cost(whole, c) == pytest.approx(_cheapest(roles)) == cost(cut, c)
        text = "".join(r[5] for r in cut if r[0] == c)
        order = re.findall(r"<\|(system|user|assistant)\|>", text)
        assert order[0] in ("system", "user") and "system" not in order[1:] and order.count("system") + len(order) >= 1
        assert all(a != b for a, b in itertools.pairwise(order)) and text.endswith("<|end|>\n")
        assert text.count("<|end|>") == len(order)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for found in (near_duplicates(docs), remove_repeats(docs), scan_notices(docs), mix_sources(docs), pack_documents(docs, path, 2)):
        assert found.count() == 0
