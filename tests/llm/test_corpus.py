"""The corpus operators against plain-Python versions, exact round trips and odd rows."""

from __future__ import annotations

import base64
import json
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from telemetra.llm import chat, decontamination, licenses, line_dedup, near_duplicates, packing, quality, secrets
from telemetra.llm import sharding, token_files
from telemetra.llm.batches import SLICE_ROWS
from telemetra.llm.tokens import encoder, read_vocabulary
from telemetra.sources.files import table_path

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ODD = [(1, None), (2, ""), (3, " \n "), (4, "é"), (4, "é"), (None, "one two"), (5, "a " * 30000)]


def words(text):
    return WORDS.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


@pytest.mark.parametrize("operator", [
    quality.text_statistics, lambda t: quality.judge(quality.text_statistics(t)), line_dedup.remove_repeated_passages,
    near_duplicates.near_duplicate_classes, secrets.scan_secrets, licenses.find_licenses, packing.pack_documents,
    lambda t: sharding.shuffle_into_shards(t, 4),
    lambda t: decontamination.decontaminate(t, t.select(F.lit(1).alias("item_id"), "text"))])
def test_odd_rows_and_empty_tables(table, operator):
    odd = table(ODD).withColumns({"matches": F.lit(1), "shard": F.lit("x"), "kept": F.lit(2), "cuts": F.lit("c")})
    assert operator(odd).count() >= len(ODD)
    assert operator(odd.where("false")).count() == 0


@pytest.mark.parametrize("operator", [
    lambda t: quality.judge(quality.text_statistics(t)), line_dedup.remove_repeated_passages, near_duplicates.near_duplicate_classes,
    packing.pack_documents, lambda t: decontamination.decontaminate(t, t.select(F.lit(1).alias("item_id"), "text"))])
def test_columns_of_any_name_are_kept(table, operator):
    names = ["_row", "_key", "_packed", "_spans", "bands", "content", "node", "root", "matches_before", "pieces", "items",
             "shard", "x0", "m0", "_all", "column_0", "odd ` name"]
    rows = table([(1, "one two three"), (2, None)])
    rows = rows.select("*", *[F.concat(F.lit(name), F.col("doc_id")).alias(name) for name in names])
    for row in operator(rows).collect():
        assert [row[name] for name in names] == [f"{name}{row['doc_id']}" for name in names]


def test_ids_equal_the_whole_tokenizer(small, spark):
    encode = encoder(read_vocabulary())
    texts = [r.text for r in spark.read.parquet(table_path(small, "documents")).select("text").limit(60).collect()]
    for text in [*texts, "", " ", "  a  b ", "a\n b\t c", "x  ", "\n\n a", "it's we'll 's", "a  b 　c", "²x ł.y"]:
        assert encode.encode(text) == encode.ids(text)


def test_spaces_of_all_kinds_after_a_space_keep_the_ids():
    encode = encoder(read_vocabulary())
    for space in ["", " ", "\n", "\t", "\r", "\x1c", "\x85", "\u00a0", "\u2003", "\u3000"]:
        for text in [f"one two, {space}three. four", f"one two. {space}", f" {space}one\ntwo it's"]:
            for _ in range(2):  # the second time from the words that were kept
                assert encode.encode(text) == encode.ids(text)


def test_packing_places_every_id_once(table, prose):
    texts = [(i, prose(i, n)) for i, n in enumerate([3, 900, 2500, 40, 0, 1, 700, 650, 300, 20] * 6)]
    rows = packing.pack_documents(table(texts), 1024).collect()
    encode, sequences, pieces = encoder(read_vocabulary()).encode, defaultdict(list), defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
        pieces[row.doc_id].append(row)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024
    for i, text in texts:
        ids, at = encode(text) + bytes(4), 0
        for row in sorted(pieces[i], key=lambda r: r.piece):
            assert row.start == at and row.ids_crc32 == zlib.crc32(ids[4 * at : 4 * (at + row.length)])
            at += row.length
        assert at == len(ids) // 4
    assert len(sequences) <= 1.03 * sum(r.length for r in rows) / 1024 + 1


def test_crossover_keeps_every_document_once():
    chance = random.Random(5)
    sizes = [chance.randint(1, 100) for _ in range(300)]
    one, other = (packing.best_fit(chance.sample(range(300), 300), sizes, [], 128) for _ in range(2))
    child = packing.crossover(one, other, sizes, 128, chance)
    assert sorted(i for group in child for i in group) == list(range(300))
    assert max(sum(sizes[i] for i in group) for group in child) <= 128


def test_benchmark_matches_equal_brute_force(spark, table, prose):
    items = [(1, prose(900, 40)), (2, prose(901, 14)), (3, "Short item here"), (4, None), (5, prose(900, 40))]
    texts = [(i, prose(i, 200)) for i in range(30)]
    texts[3] = (3, prose(3, 50) + " " + " ".join(items[0][1].split(" ")[5:30]) + " " + prose(4, 50))
    texts[4] = (4, items[1][1].upper() + " short ITEM, here")
    texts += [(31, "short item"), (32, None)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r for r in decontamination.decontaminate(table(texts), benchmark).collect()}
    for i, text in texts:
        own, hit, found = words(text), set(), set()
        for item, other in items:
            run = words(other)
            size = min(13, len(run))
            windows = {tuple(run[k : k + size]) for k in range(len(run) - size + 1)} if run else set()
            for k in range(len(own) - size + 1):
                if tuple(own[k : k + size]) in windows:
                    hit |= set(range(k, k + size))
                    found.add(item)
        assert (got[i].n_words, got[i].n_hit, set(got[i].item_ids)) == (len(own), len(hit), found)
    assert max(m.n_words for m in got[3].matches) == len(words(" ".join(items[0][1].split(" ")[5:30])))


def test_near_copies_share_a_class(table, prose):
    base, rows = prose(1, 300).split(" "), []
    for i in range(40):  # each copy has a few words of its own
        copy, chance = list(base), random.Random(i)
        for _ in range(4):
            copy[chance.randrange(300)] = f"new{i}"
        rows.append((i, " ".join(copy) if i else " ".join(base)))
    rows += [(100 + i, prose(50 + i, 120)) for i in range(20)] + [(200, prose(50, 120)), (201, None), (202, "")]
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_classes(table(rows)).collect()}
    assert {got[i].class_id for i in range(40)} == {0}
    assert got[200].class_id == 100 and not got[200].first
    assert sum(r.first for r in got.values()) == 1 + 20 + 2


def test_long_chains_of_near_copies_are_one_class(table, prose):
    rows = []
    for chain in range(3):
        text = prose(60 + chain, 300).split(" ")
        for i in range(40):  # similar to its neighbours in the chain alone
            rows.append((100 * chain + i, " ".join(text)))
            for k in range(4):
                text[(i * 4 + k) * 37 % 300] = f"new{i}x{k}"
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(table(rows)).collect()}
    assert got == {i: i // 100 * 100 for i, _ in rows}


def test_variants_of_one_text_take_few_comparisons(table, prose, monkeypatch):
    base, rows, compared, add_columns = prose(80, 300).split(" "), [], [], near_duplicates.add_columns
    for i in range(150):  # too far from the base and from each other, but each has a near copy
        text, chance = list(base), random.Random(i)
        for k in chance.sample(range(300), 10):
            text[k] = f"new{i}x{k}"
        rows.append((i, " ".join(text)))
        text[chance.randrange(300)] = "changed"
        rows.append((1000 + i, " ".join(text)))

    def counting(pairs, added, compute):
        if added.startswith("similarity"):
            compared.append(pairs.count())
        return add_columns(pairs, added, compute)

    monkeypatch.setattr(near_duplicates, "add_columns", counting)
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(table(rows)).collect()}
    assert got == {i: i % 1000 for i, _ in rows}
    assert sum(compared) < 10 * len(rows)


def test_dart_signatures_estimate_weighted_similarity():
    chance = np.random.default_rng(3)
    elements = chance.integers(0, 2**63, 400).astype(np.uint64)
    one, other = chance.uniform(0.2, 3, 400), chance.uniform(0.2, 3, 400)
    signs = near_duplicates.dart_signatures(np.tile(elements, 2), np.repeat([0, 1], 400), 2, 4096, np.concatenate([one, other]))
    truth = np.minimum(one, other).sum() / np.maximum(one, other).sum()
    assert abs((signs[0] == signs[1]).mean() - truth) < 0.04


def test_repeated_passages_go_from_later_documents(table, prose):
    passage, keep = prose(7, 80).replace("\n", " "), {i: prose(20 + i, 60) for i in range(6)}
    rows = [(i, keep[i] + " " + passage + " " + keep[(i + 1) % 6]) for i in range(0, 6, 2)] + [(9, prose(99, 100))]
    rows += [(10, prose(99, 100)), (11, None)]
    got = {r.doc_id: r for r in line_dedup.remove_repeated_passages(table(rows)).collect()}
    middle = " ".join(passage.split(" ")[20:60])
    assert middle in got[0].text and got[0].text == rows[0][1]
    for i in (2, 4):
        assert middle not in got[i].text
        assert keep[i][:200] in got[i].text and keep[i + 1][-200:] in got[i].text
    assert got[9].text == rows[3][1] and got[10].text == "" and got[11].text is None


def test_passages_of_fifty_words_go_to_the_word(table):
    own = lambda seed, n: " ".join(f"w{seed}x{k}" for k in range(n))
    passages = [own(i, 51) for i in range(60)]
    rows = [(0, " ".join(f"{p} {own(1000 + i, 9)}" for i, p in enumerate(passages)))]
    rows += [(1 + i, f"{own(100 + i, 30)} {p} {own(200 + i, 30)}") for i, p in enumerate(passages)]
    got = {r.doc_id: r for r in line_dedup.remove_repeated_passages(table(rows)).collect()}
    assert got[0].text == rows[0][1]
    for i in range(60):
        assert got[1 + i].text == f"{own(100 + i, 30)} {own(200 + i, 30)}" and [c.words for c in got[1 + i].cuts] == [51]


def test_passages_go_when_repeated_or_out_of_order(table):
    own = lambda seed, n: " ".join(f"w{seed}x{k}" for k in range(n))
    one, other = own(1, 60), own(2, 60)
    rows = [(0, f"{one} {own(3, 40)} {one} {own(4, 40)} {other}"), (1, f"{own(5, 40)} {one} {own(6, 40)}"),
            (2, f"{other} {own(7, 40)} {one}"), (3, f"{other} {own(8, 40)} {other} {own(9, 40)}")]
    got = {r.doc_id: r.text.split() for r in line_dedup.remove_repeated_passages(table(rows)).collect()}
    assert got == {0: rows[0][1].split(), 1: f"{own(5, 40)} {own(6, 40)}".split(), 2: own(7, 40).split(),
                   3: f"{own(8, 40)} {own(9, 40)}".split()}


def test_shards_have_exact_sizes_and_all_rows(table):
    rows = sharding.shuffle_into_shards(table([(i % 50, "t") for i in range(1003)]).repartition(5), 16).collect()
    slots = defaultdict(list)
    for row in rows:
        slots[row.shard].append(row.slot)
    assert sorted(map(len, slots.values())) == [62] * 5 + [63] * 11
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert Counter(r.doc_id for r in rows) == Counter(i % 50 for i in range(1003))


def test_communication_matrix_has_given_sums_and_fair_means():
    rows, sizes = [30, 0, 50, 20], [40, 60]
    drawn = [sharding.communication_matrix(rows, sizes, seed) for seed in range(400)]
    assert all(m.sum(axis=1).tolist() == rows and m.sum(axis=0).tolist() == sizes for m in drawn)
    assert abs(np.mean([m[0, 0] for m in drawn]) - 12) < 0.5
    large = [sharding.draw(4 * 10**9, 6 * 10**9, 10**6, np.random.default_rng(s)) for s in range(200)]
    assert abs(np.mean(large) - 400_000) < 200 and 300 < np.std(large) < 700


def test_chat_windows_read_back_exactly(spark):
    chance, turns = random.Random(2), []
    for conv in range(12):  # made-up turns, some with control strings of chat templates in them
        turns += [(conv, 0, "system", "be <|end|> brief")] * (conv % 2)
        turns += [(conv, n + 1, ("user", "assistant")[n % 2], chance.choice(["", "\\<|turn|>", "<\\|x", "héé " * 99, "ok" * 700]))
                  for n in range(conv * 3)]
    turns.append((90, 0, None, None))
    windows = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), 300, 80)
    read, expected = defaultdict(list), defaultdict(list)
    for row in sorted(chat.read_turns(windows).collect(), key=lambda r: r.window):
        read[row.conv_id] += [(t.role, t.text) for t in row.turns]
        read[row.conv_id, "loss"] += row.learned
    for conv, _, role, text in turns:
        expected[conv].append((role or "", text or ""))
    for conv, said in expected.items():
        assert read[conv] == said and read[conv, "loss"] == [t for r, t in said if r == "assistant"]
    assert windows.where("window > 1 and conv_id = 11 and text not like '<|turn|>system%'").count() == 0


def test_chat_windows_keep_their_budget_in_real_tokens(spark, medium):
    vocabulary = read_vocabulary()
    tokenizer = Tokenizer.from_str(vocabulary)
    words = chat.single_tokens(spark, vocabulary)
    count = lambda text: len(tokenizer.encode(text, add_special_tokens=False).ids)
    assert all(count(row.word) == 1 for row in words.collect())
    # made-up turns that are hard to count: contractions, marks, spaces, other scripts; one system turn is long
    odd = ["don't!'said  the\u00a0 man\n\n", "x9'll 12345 --__-- naïve", "слово 漢字 " * 9, "the " * 60, "zqxjkv" * 20, "", " \t "]
    made_up = [(-1 - c, n, "system" if n == 0 and c else ("user", "assistant")[n % 2], " the" * 90 * c if n == 0 else odd[n * (c + 3) % 7])
               for c in range(4) for n in range(40)]
    turns = spark.createDataFrame(made_up, "conv_id long, turn long, role string, text string")
    turns = turns.unionByName(spark.read.parquet(f"{medium}/conversations.parquet").select(*turns.columns))
    sizes = []
    for row in chat.format_conversations(turns, 300, 80, words).collect():
        lines = row.text.split(chat.END)[:-1]
        others = len(lines) - row.repeated - (row.window == 1 and lines[0].startswith(chat.TURN + "system"))
        if others > 1:
            sizes.append(count(row.text))
    assert max(sizes) <= 380 and np.median(sizes) > 150


def test_license_places_and_notices(table):
    rows = [(1, "The MIT License. mit license"), (2, "Licensed under the Apache-License, (Version) 2.0!"), (3, "mit, no license"),
            (4, "GNU General Public License"), (5, None)]
    got = {r.doc_id: r for r in licenses.find_licenses(table(rows)).collect()}
    assert [(p.label, p.first_word) for p in got[1].places] == [("mit", 1), ("mit", 3)]
    assert [p.label for p in got[2].places] == ["apache"] and [n.label for n in got[2].notices] == ["apache-2.0"]
    assert not got[3].places and [p.label for p in got[4].places] == ["gpl"] and got[5].n_words == 0


def test_notices_are_told_from_similar_ones(table):
    header = "under the terms of the GNU {} Public License as published by the Free Software Foundation"
    rows = [(1, header.format("General"), ["gpl"]), (2, header.format("Lesser General"), ["lgpl"]),
            (3, "licensed under the GNU General Public License, version 2", []),
            (4, "licensed under the GNU General Public License (GPL), version 3", ["gpl-3.0"]),
            (5, "all rights all rights", []), (6, "rights reserved all rights", []), (7, "All rights reserved", ["all-rights-reserved"]),
            (8, "Licensed under the Apache License, Version 1.1", [])]
    got = licenses.find_licenses(table([(i, text) for i, text, _ in rows])).collect()
    assert {r.doc_id: [n.label for n in r.notices] for r in got} == {i: labels for i, _, labels in rows}
    long = " ".join(f"w{k}" for k in range(150))
    found = licenses.find_licenses(table([(1, f"x {long}")]), phrases={long: "p"}, notices={long: "n"}).first()
    assert [tuple(p) for p in found.places] == [("p", 1)] and [tuple(n) for n in found.notices] == [("n", 1, 1.0)]


def test_secrets_are_confirmed_by_structure():
    # made-up credentials: a key with toy numbers and a token that signs nothing
    number = lambda n: b"\x02" + bytes([len(n)]) + n
    body = number(b"\0") + b"".join(number(bytes([7] * 9)) for _ in range(8))
    key = base64.b64encode(b"\x30" + bytes([len(body)]) + body).decode()
    part = lambda value: base64.urlsafe_b64encode(json.dumps(value).encode()).decode().rstrip("=")
    token = f"{part({'alg': 'HS256'})}.{part({'sub': 1})}.c2lnbmF0dXJl"
    text = f"é {key} and {token} or {key[:-8]}"
    assert secrets.find_secrets(text) == [("private_key", 2, 2 + len(key)), ("signed_token", 7 + len(key), 7 + len(key) + len(token))]
    found = secrets.find_secrets('API_KEY: "abcdefghijkl" secret=short AKIAABCDEFGHIJKLMN deadbeefdeadbeef')
    assert [kind for kind, _, _ in found] == ["assign", "access", "hex"]


def test_any_text_is_scanned(table):
    # made up: a token whose claims are nested too deeply to read, broken encodings and very long runs
    part = lambda text: base64.urlsafe_b64encode(text.encode()).decode().rstrip("=")
    nested = f"{part('{' + chr(34) + 'alg' + chr(34) + ':' + '[' * 200_000)}.{part('{}')}.c2ln"
    texts = [nested, "eyJ.eyJ.", "30" + "8" * 61, "30" + "82ffff" * 200_000, "A" * 3_000_001, "퟿=" * 40, "MII" + "A" * 61 + "\\n" * 9]
    assert [kind for text in texts for kind, _, _ in secrets.find_secrets(text) if kind == "signed_token"] == []
    assert secrets.scan_secrets(table(enumerate(texts[:4]))).count() == 4


def test_base_secrets_equal_brute_force(table):
    chance = random.Random(8)
    parts = ["password", "API_KEY", "toKen", "apikey", '"', "'", " ", ":", "=", "é", "AKIA", "\n", "deadbeef", "0123456789ab", "ABCDEFGH", "s3cr/t."]
    texts = ["".join(chance.choice(parts) for _ in range(60)) for _ in range(60)]
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    for row in secrets.scan_secrets(table(enumerate(texts))).collect():
        text = texts[row.doc_id]
        plain = {("assign", *m.span()) for m in assign.finditer(text) if len(m[2]) >= 12}
        plain |= {("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18}
        plain |= {("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16}
        assert {(s.kind, s.start, s.end) for s in row.secrets if s.kind in ("assign", "access", "hex")} == plain


def test_wrapped_keys_of_any_size_are_found():
    # made-up keys: the right structure around bytes that are no key
    def element(tag, content):
        size = len(content)
        return bytes([tag, size] if size < 128 else [tag, 0x82, size >> 8, size & 255]) + content

    for size in [*range(130, 180), 1190, 1191, 1192, 2350]:
        key = element(0x30, element(2, b"\0") + element(0x30, element(6, b"*\x86H")) + element(4, (bytes(range(1, 251)) * 10)[:size]))
        lines = re.findall(".{1,64}", base64.b64encode(key).decode())
        for line_end in ("\n", "\r\n", "\\n", "\\r\\n"):
            for after in (f"{line_end}-----END PRIVATE KEY-----", f"{line_end}and", '"'):
                before, body = f"-----BEGIN PRIVATE KEY-----{line_end}", line_end.join(lines)
                assert secrets.find_secrets(before + body + after) == [("private_key", len(before), len(before + body))]


def test_rows_keep_their_own_secrets_across_slices(table):
    # keys made up for the test; more rows in one partition than are handed back at once
    rows = [(i, "x " * (i % 7) + "AKIA" + "A" * (14 + i % 5)) for i in range(2 * SLICE_ROWS + 1)]
    got = secrets.scan_secrets(table(rows).coalesce(1)).collect()
    assert {r.doc_id: [tuple(s) for s in r.secrets] for r in got} == {
        i: [("access", 2 * (i % 7), len(text))] for i, text in rows}
    assert len(got) == len(rows)


def test_token_files_are_stitched_across_blocks(spark, tmp_path):
    counts = {"a": [3, 0, 50, 7], "b": [100], "c": []}
    for name, sizes in counts.items():
        ids = [x for n in sizes for x in [5] * n + [9]]
        np.array(ids[:-1] if name == "b" else ids, "<u2").tofile(tmp_path / name)
    got = token_files.count_tokens(spark, str(tmp_path), 9, block_tokens=8).orderBy("file", "document").collect()
    assert [(r.file[-1], r.n_tokens) for r in got] == [(f, n) for f, sizes in counts.items() for n in sizes]


def test_statistics_equal_brute_force(spark, small):
    documents = spark.read.parquet(table_path(small, "documents"))
    for row in quality.text_statistics(documents).collect():
        own = re.findall(r"[^\x20\x09-\x0D]+", row.text)
        windows = [tuple(own[i : i + 3]) for i in range(len(own) - 2)]
        count = Counter(windows)
        repeated = {k for i, w in enumerate(windows) if count[w] > 1 for k in (i, i + 1, i + 2)}
        lines = [line for line in row.text.split("\n") if line.strip(" \t\n\v\f\r")]
        assert (row.n_words, row.word_chars, row.n_repeat_words, row.n_dup_lines) == (
            len(own), sum(map(len, own)), len(repeated), len(lines) - len(set(lines)))


def test_junk_is_an_outlier_of_its_source(table, prose):
    rows = [(i, prose(i, 150)) for i in range(120)] + [(500 + i, " | ".join(prose(i, 90).split())) for i in range(5)]
    got = {r.doc_id: r.kept for r in quality.judge(quality.text_statistics(table(rows))).collect()}
    assert all(kept == (i < 500) for i, kept in got.items())


def test_junk_of_small_sources_is_judged_by_its_language(spark, prose):
    junk = " | ".join(prose(700, 90).split())
    rows = [(i, prose(i, 150), "en", "large") for i in range(60)] + [(60 + i, prose(60 + i, 150), "en", f"s{i}") for i in range(5)]
    rows += [(100, junk, "en", "s1"), (101, junk, "de", "s1"), (102, prose(102, 150), "de", "s1"), (103, "few words", "fr", "s2")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = {r.doc_id: r.kept for r in quality.judge(quality.text_statistics(documents)).collect()}
    assert {i for i, kept in got.items() if not kept} == {100, 101, 103} and len(got) == len(rows)
