"""Corpus operators against brute-force versions on small made-up rows, odd rows included."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from crawlmap.llm import (
    chat, decontamination, licenses, mixing, near_duplicates, personal_data, quality, repeated_passages, spot_signatures, token_lengths,
)

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
WORDS = [a + b for a in "the of and cat dog sun tree stone river cloud".split() for b in ("", "s", "ly", "er")]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: near copies in a chain, exact copies, nulls, blanks, repeated ids and one long text."""
    rng = random.Random(5)
    rows = [(i, prose(rng, 60), "en", f"s{i % 3}", 1) for i in range(60)]
    text = prose(rng, 80).split()
    for i in range(60, 80):
        text[rng.randrange(len(text))] = f"new{i}"
        rows.append((i, " ".join(text), None, None, None))
    rows += [(80, None, "en", "s1", 0), (81, "", "en", "s1", 0), (82, " \n\t ", "en", "s1", 3), (83, "One two", "en", "s1", 7),
             (84, "one TWO", "en", "s1", 7), (85, rows[3][1], "en", "s0", 1), (86, prose(rng, 20_000), "en", "s0", 1),
             (None, rows[3][1], None, None, None), (87, rows[4][1], "en", "s9", 1), (87, rows[4][1], "en", "s9", 1)]
    return spark.createDataFrame(rows, DOCS).withColumn("score", F.lit("clash")).withColumn("spans", F.lit(1))


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def test_near_duplicates_match_all_pairs(docs, nothing):
    rows = {r.doc_id: r.text for r in docs.collect() if r.doc_id is not None}
    sets = {}
    for doc_id, text in rows.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    parent = {i: i for i in rows}

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for a in rows:
        for b in rows:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    found = near_duplicates.near_duplicates(docs, percent=85).collect()
    assert len(found) == docs.count()
    for row in found:
        if row.doc_id is None:
            assert row.component_id is None and row.kept
        else:
            assert (row.n_shingles, row.component_id) == (len(sets[row.doc_id]), root(row.doc_id)), row
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").count() == 0
    assert near_duplicates.drop_near_duplicates(nothing).count() == 0


def test_short_texts_at_the_threshold_are_linked(spark):
    rows = []
    for i in range(400):  # 4 of 5 shingles shared, then 6 of 7
        words = [f"w{i}x{k}" for k in range(9 if i % 2 else 11)]
        rows += [(2 * i, " ".join(words[:-1])), (2 * i + 1, " ".join(words))]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id int, text string"), percent=80)
    assert [r.doc_id for r in found.where("component_id <> doc_id - doc_id % 2").collect()] == []


def test_benchmark_leaks_survive_small_edits(spark, docs, nothing):
    rng = random.Random(9)
    item = prose(rng, 40)
    edited = item.upper().replace(" ", "\n", 3).replace("CAT", "CAR", 1)
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "short"), (1, item)], "item_id bigint, text string")
    texts = [(1, "é " + item + " tail"), (2, prose(rng, 30) + edited + prose(rng, 9)), (3, item[:len(item) // 2]), (4, None), (5, ""), (6, "short")]
    found = decontamination.benchmark_leaks(spark.createDataFrame(texts, "doc_id bigint, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (2, 1)}
    assert {r.doc_id: r.edits for r in found}[1] == 0
    first = next(r for r in found if r.doc_id == 1)
    assert texts[0][1][first.start:first.end].strip(" .") == item.strip(" .")
    assert decontamination.drop_leaking(docs, benchmark).count() == docs.count()
    assert decontamination.benchmark_leaks(nothing, benchmark).count() == 0


def test_benchmark_leaks_in_any_script_and_typography(spark):
    items = [(1, "the cat - the tree 'n' river"), (2, "река течёт под старым мостом"), (3, "ο λόγος της πόλης είναι μεγάλος")]
    texts = [(1, "So: the cat \u2014 the tree \u2019n\u2019 river\u2026 and on"), (2, "Вот: РЕКА ТЕЧЁТ ПОД СТАРЫМ МОСТОМ!"),
             (3, "Ο ΛΌΓΟΣ ΤΗΣ ΠΌΛΗΣ ΕΊΝΑΙ ΜΕΓΆΛΟΣ")]
    found = decontamination.benchmark_leaks(spark.createDataFrame(texts, "doc_id int, text string"),
                                            spark.createDataFrame(items, "item_id int, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.edits) for r in found) == [(1, 1, 0), (2, 2, 0), (3, 3, 0)]


#: Plain forms of the fixed formats; the library's patterns must match the same spans.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    found = []
    for no, (kind, pattern) in enumerate(PLAIN.items()):
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            luhn = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0
            valid = {"email": True, "ip": all(int(p) < 256 for p in match[0].split(".")) if kind == "ip" else False,
                     "card": 12 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]
            if valid:
                found.append((match.start(), no, match.end()))
    return sorted(found)


def test_personal_data_matches_plain_patterns(spark, nothing):
    rng = random.Random(1)  # made-up fragments that look like personal data
    pieces = ["a", "1", "23", "4.", "@", "b.c", "+", "(", ")", " ", "-", "\u0001", "é", "\U0001F600", "%", "\n", "255",
              "4111 1111 1111 1111", "+1 (482) 555-7163", "x@mail.example.com", "10.0.0.1"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 50))) for _ in range(600)] + ["1" * 20_000, "a" * 20_000, None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    model = personal_data.fit_candidates(docs)
    for row in personal_data.find_personal_data(docs, model).collect():
        base = [tuple(s) for s in row.base_spans]
        assert base == plain_spans(row.text or ""), row.text
        assert set(base) <= {tuple(s) for s in row.personal_spans}
    clean = personal_data.redact(spark.createDataFrame([(1, "to x@mail.example.com, now", "en", "s", 26), (2, None, None, None, None)], DOCS))
    assert [tuple(r) for r in clean.orderBy("doc_id").collect()] == [(1, "to [email], now", "en", "s", 15), (2, None, None, None, None)]
    assert personal_data.redact(nothing).count() == 0


def test_personal_data_in_other_forms(spark):
    rng = random.Random(3)  # made-up addresses and numbers
    digits = lambda n: "".join(rng.choice("123456789") for _ in range(n))
    texts = [f"{prose(rng, 5)} {rng.choice(['call ', ''])}+1 ({digits(3)}) 555-{digits(4)} or ann.{digits(2)}@mail.example.com {prose(rng, 5)}"
             for _ in range(60)]
    other = ["555-123-4567", "(030) 123-4567", "555.123.4567", "anna (at) example (dot) org", "bob [at] mail.example.com"]
    texts += [f"{prose(rng, 3)} {span} {prose(rng, 3)}" for span in other for _ in range(200)]
    plain = ["2024-01-05 12:30", "1990-1995", "1.234.567.890", "lunch (at) noon", "order 5551234567", "3 @ 5.99", "8812345"]
    texts += [f"{prose(rng, 3)} {span} {prose(rng, 3)}" for span in plain for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    clean = [r.text for r in personal_data.redact(docs).orderBy("doc_id").collect()]
    for span, kind in zip(other, ["phone", "phone", "phone", "email", "email"]):
        wanted = {(i, text.replace(span, f"[{kind}]")) for i, text in enumerate(texts) if f" {span} " in text}
        assert wanted <= set(enumerate(clean)), span
    assert clean[-len(plain) * 20:] == texts[-len(plain) * 20:]


@pytest.mark.parametrize("others", [600, 5])
def test_numbers_of_things_stay(spark, others):
    """Made-up phone numbers, and numbers of the same form whose words name a thing; few or many of them."""
    rng = random.Random(others)
    number = lambda: f"{rng.randint(200, 999)}-{rng.randint(200, 999)}-{rng.randint(1000, 9999)}"
    texts = [f"{prose(rng, 4)} {rng.choice(['call', 'phone:', 'my number is'])} +1 {number()} {prose(rng, 4)}" for _ in range(60)]
    things = ["spare part no. {} fits the pump", "see invoice {} of May", "Order number: {} was sent", "serial {}", "ref. {}, page 2"]
    texts += [rng.choice(things).format(number()) for _ in range(others)]
    phones = [f"{rng.choice(['call me at', 'tel.', 'phone no.', 'Fax'])} {number()} today" for _ in range(40)]
    clean = [r.text for r in personal_data.redact(spark.createDataFrame(list(enumerate(texts + phones)), "doc_id int, text string"))
             .orderBy("doc_id").collect()]
    assert clean[60:60 + others] == texts[60:]
    assert all("[phone]" in text and not re.search("[0-9]", text) for text in clean[:60] + clean[-40:])


def test_mix_meets_every_target(docs, nothing):
    mix = mixing.mix_sources(docs).collect()
    assert len(mix) == docs.count() and sorted(map(str, mix)) == sorted(map(str, mixing.mix_sources(docs).collect()))
    taken, target, sizes = Counter(), {}, Counter()
    for row in mix:
        assert 0 <= row.taken <= 3 * row["size"]
        taken[row.source] += row.taken
        sizes[row.source] += row["size"]
        target[row.source] = row.target
    assert all(abs(taken[s] - target[s]) <= 0.5 and target[s] <= 3 * sizes[s] for s in target)
    assert abs(sum(target.values()) - sum(sizes.values())) < 1e-6
    assert mixing.mixed_documents(nothing).count() == 0


def test_mixed_documents_keep_rows_without_id(spark):
    rows = [(None if i % 2 else i, f"word{i} and more", "a") for i in range(40)] + [(None, "the same text", "b")] * 30 + [(7, "x y", None)] * 5
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string")
    wanted = {r.source: r.n for r in mixing.mix_sources(docs).groupBy("source").agg(F.sum("taken").alias("n")).collect()}
    found = mixing.mixed_documents(docs).collect()
    assert {s: sum(r.mix_words for r in found if r.source == s) for s in wanted} == wanted
    assert any(r.doc_id is None for r in found)


def test_quality_on_held_out_texts(spark, nothing):
    rng = random.Random(2)
    rows = [(i, prose(rng, 40) if i % 2 else " ".join(f"{rng.choice(WORDS)}##" for _ in range(40))) for i in range(600)]
    docs = spark.createDataFrame(rows + [(600, None), (601, "")], "doc_id int, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(None, 1), (5, None)], "doc_id int, quality int")
    model = quality.fit_quality(docs, labels)
    scored = quality.score_quality(docs, model).collect()
    assert all(0 <= r.score <= 1 for r in scored) and len(scored) == 602
    held_out = [r for r in scored if 300 <= r.doc_id < 600]
    assert sum((r.score >= 0.5) == bool(r.doc_id % 2) for r in held_out) >= 0.97 * len(held_out)
    assert quality.keep_good(nothing, labels.limit(0)).count() == 0


def test_repeated_passages_match_all_strings(spark, nothing):
    rng = random.Random(4)
    base = ["".join(rng.choice("ab cé") for _ in range(400)) for _ in range(3)]
    rows = [(i, base[i % 3][rng.randint(0, 100):rng.randint(200, 400)] + rng.choice(["", "x", "abc" * 60])) for i in range(60)]
    rows += [(60, None), (61, ""), (62, "q" * 400)]
    seen, expected = set(), {}
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = set()
        for i in range(len(data) - 99):
            gone.update(range(i, i + 100) if data[i:i + 100] in seen else ())
            seen.add(data[i:i + 100])
        expected[doc_id] = bytes(b for i, b in enumerate(data) if i not in gone)
    found = repeated_passages.remove_repeated(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == expected
    assert repeated_passages.remove_repeated(nothing).count() == 0


def test_merged_shards_equal_one_transform():
    rng = random.Random(6)
    strings = [bytes(rng.choice(b"ab") for _ in range(150)) for _ in range(12)]
    whole = repeated_passages.repeated_strings(strings)
    held, repeated_passages.SHARD_BYTES = repeated_passages.SHARD_BYTES, 300
    try:
        assert (repeated_passages.repeated_strings(strings) == whole).all()
    finally:
        repeated_passages.SHARD_BYTES = held


def test_license_notices(spark, nothing):
    notice = licenses.NOTICES[3][1]
    texts = [(1, "x " + notice.upper().replace(" free ", " gratis ") + " y"), (2, "Released under the MIT License. Licensed under CC BY-NC 4.0."),
             (3, "the license of the cat"), (4, None), (5, "")]
    found = licenses.license_notices(spark.createDataFrame(texts, "doc_id int, text string")).collect()
    assert Counter((r.doc_id, r.license) for r in found) == {(1, "MIT"): 1, (2, "MIT"): 1, (2, "CC-BY-NC-4.0"): 1}
    assert licenses.license_notices(nothing).count() == 0


def test_license_names_are_exact():
    known = licenses.Notices(licenses.NOTICES, licenses.COVERAGE)
    wordings = {license: re.sub("[{}]", "", text) for license, text in licenses.NOTICES[:20] if len(text) > 100}
    texts = {text: license for license, text in wordings.items()} | {
        "Released under the BSD License.": "BSD", "Released under the BSD 2-Clause License.": "BSD-2-Clause", "Licensed under CC BY 4.0": "CC-BY-4.0",
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0", "Released under the ISC License.": "ISC",
        "This work is licensed under the GNU Lesser General Public License, version 2.1.": "LGPL-2.1", "Licensed under GPLv3.": "GPL-3.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
        "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA-4.0", "SPDX-License-Identifier: MPL-2.0": "MPL-2.0", "Released under the Foo License.": None}
    assert {text: [f[0] for f in known.find(text)] for text in texts} == {text: [name] if name else [] for text, name in texts.items()}


def test_fingerprints(spark, docs, nothing):
    rows = spot_signatures.with_next(docs).collect()
    assert len(rows) == docs.count()
    texts = sorted(((-1 if r.doc_id is None else r.doc_id, r.text or "") for r in docs.collect()), key=lambda r: (-r[0], r[1]))
    assert Counter((-1 if r.doc_id is None else r.doc_id, r.text, r.next_text) for r in rows) == Counter(
        (*a, b[1]) for a, b in zip(texts, texts[1:] + texts[:1]))
    by_text = defaultdict(set)
    for row in rows:
        by_text[row.text].add(tuple(row.spots))
    assert all(len(sets) == 1 for sets in by_text.values())
    pairs = {(r.a, r.b) for r in spot_signatures.similar_fingerprints(docs, 0.6).collect()}
    sets = {}
    for row in sorted((r for r in rows if r.doc_id is not None and r.spots), key=lambda r: r.doc_id):
        sets.setdefault(frozenset(row.spots), row.doc_id)
    assert pairs == {tuple(sorted((i, j))) for a, i in sets.items() for b, j in sets.items() if i < j and len(a & b) >= 0.6 * len(a | b)}
    assert spot_signatures.with_next(nothing).count() == 0


def test_token_totals(docs, nothing):
    import os
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_lengths.RANK_FILE)
    histogram = token_lengths.length_histogram(docs, path)
    lengths = [r.n_tokens for r in histogram.collect() for _ in range(r.n_docs)]
    assert len(lengths) == docs.count() and min(lengths) == 0
    for row in token_lengths.context_totals(histogram).collect():
        assert row.truncated_total == sum(min(n, row.n_tokens) for n in lengths)
        assert row.docs_at_least == sum(n >= row.n_tokens for n in lengths)
    assert token_lengths.context_totals(token_lengths.length_histogram(nothing, path)).count() == 0


def test_chat_repair_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(chat, "BLOCK_TURNS", 3)
    rng = random.Random(2)  # made-up turns with wrong, missing and unknown roles
    rows = [(i // 20 if i < 100 else None, rng.choice([None, 1, 2, 3]), rng.choice(["user", "assistant", "system", None, "Human", "x"]), f"t{i}")
            for i in range(120)]
    turns = defaultdict(list)
    for row in sorted(chat.format_chats(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).collect(),
                      key=lambda r: r.position):
        turns[row.conv_id].append(row)
    assert sum(map(len, turns.values())) == len(rows)

    def cost(roles, repaired):
        each = [(0 if new == role else 2 if role else 1) + (action == "merge") + 3 * bool(inserted)
                for role, (new, action, inserted) in zip(roles, repaired)]
        return sum(each) + 3 * (repaired[-1][0] == 2)

    for conversation in turns.values():
        roles = [chat.role_number(r.role) for r in conversation]
        got = [(chat.ROLES.index(r.new_role), r.action, r.inserted) for r in conversation]
        assert cost(roles, got) == cost(roles, chat.repair(roles))
        order = re.findall(r"im_start\|>(\w+)", "".join(r.rendered for r in conversation))
        assert re.fullmatch("(system )?(user assistant )+", " ".join(order) + " ")
