"""Quality rules, personal data and license notices against plain restatements and examples."""

import random
import re

from quotelake.llm import licenses, pii, quality_rules

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")


def test_emails_and_addresses_match_the_whole_patterns():
    rng = random.Random(3)
    for _ in range(20_000):
        text = "".join(rng.choice("ab.@_ -é1") for _ in range(rng.randint(1, 14)))
        assert list(pii.emails(text)) == [m.span() for m in EMAIL.finditer(text)], text
        text = "".join(rng.choice("11.. a") for _ in range(rng.randint(5, 16)))
        assert [m.span() for m in pii.IP.finditer(text)] == [m.span() for m in IP.finditer(text)]


def test_validators_and_context(spark):
    # Made-up personal data: test card and account numbers that belong to nobody.
    texts = ["é 4111 1111 1111 1111 x", "4111 1111 1111 1112", "10.0.0.256 and 10.0.0.1",
             "+31 20 555 0100", "+1 2", "bank account GB82 WEST 1234 5698 7654 32",
             "GB83 WEST 1234 5698 7654 32", "call 020 555 0100", "version 020 555 0100",
             None, "", "1" * 50_000, "a" * 50_000 + "@", "00000000000.1.1.1"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.spans for r in pii.personal_data_report(docs).collect()}
    assert [got[i] for i in range(len(texts))] == [
        "card:2:21", "", "ip:15:23", "phone:0:15", "", "iban:13:40", "", "local_phone:5:17", "",
        "", "", "", "", "ip:0:17"]


def test_account_numbers_end_where_their_country_says():
    # Made-up account numbers; the words after them could belong to one.
    text = "ES91 2100 0418 4502 0005 1332 BIC ABCD, XX91 2100 0418 4502 or DE89370400440532013000."
    assert [text[s.start:s.end] for s in pii.find_spans(text) if s.kind == "iban"] == [
        "ES91 2100 0418 4502 0005 1332", "DE89370400440532013000"]


def test_added_kinds_overlap_no_other_span():
    lines = "call 020 555 0100 or +31 020 555 0100\n"  # made-up numbers
    spans = pii.find_spans(lines * 3000)
    assert len(spans) == 6000
    ordered = sorted((s.start, s.end) for s in spans)
    assert all(a[1] <= b[0] for a, b in zip(ordered, ordered[1:]))


def test_prose_about_site_notices_stays():
    prose = "\n".join(f"In chapter {i} the author of this book tells how {word} changed the way people {i} read news."
                      for i, word in enumerate(["a cookie", "JavaScript", "sites powered by ads"] * 2))
    assert quality_rules.judge(prose)["lines_boilerplate"] == 0
    notices = "We use cookies, see our privacy policy.\nPowered by a web shop. All rights reserved."
    assert quality_rules.judge(notices)["lines_boilerplate"] == 2


def test_masking_keeps_the_rest_of_the_text():
    assert pii.redacted("write to a.b@example.com now") == "write to <email> now"
    assert pii.redacted(None) is None and pii.redacted("plain") == "plain"


def test_measures_match_a_plain_restatement():
    rng = random.Random(5)
    for _ in range(500):
        text = "".join(rng.choice(["a", "b", "é", " ", " ", "\n", "#", " "])
                       for _ in range(rng.randint(0, 60)))
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        repeated = {j for i, r in enumerate(runs) if runs.count(r) > 1 for j in (i, i + 1, i + 2)}
        lines = [s for s in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", s)]
        got = quality_rules.judge(text)
        assert (got["n_words"], got["word_chars"], got["n_repeat_words"], got["n_dup_lines"]) == (
            len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)))


def test_lines_go_first_and_then_documents(spark):
    prose = " ".join(f"Step{i} leads{i} on{i} to{i} the next{i}." for i in range(30))
    menu = "Home | News | Sport | Weather | Shop | About"
    shout = " ".join(f"BUY{i}!! NOW{i}!!" for i in range(60))
    docs = spark.createDataFrame(
        [(1, f"{menu}\n{prose}\nPowered by a web shop", 1), (2, f"{shout}\n{prose}", 1),
         (3, None, 1), (None, "", 1)], "doc_id long, text string, kept int")
    got = {r.doc_id: r for r in quality_rules.clean_lines(docs).collect()}
    assert got[1].kept and got[1].clean_text == prose
    assert (got[1].lines_navigation, got[1].lines_boilerplate) == (1, 1)
    assert not got[2].kept and not got[2].base_failed
    assert got[3].base_failed and got[None].n_words == 0


def test_notices_survive_insertions(spark):
    permission = dict((n, t) for n, t in licenses.TEMPLATES)["MIT"]
    changed = "Foo © 2020. " + permission.replace("any person", "any PERSON or company") + " The end."
    docs = spark.createDataFrame(
        [(1, changed), (2, "A word on licenses and software."), (3, None), (4, "x " * 3000 +
          "Licensed under the Apache License, Version 2.0.")], "doc_id long, text string")
    got = {r.doc_id: r.licenses for r in licenses.with_licenses(docs).collect()}
    assert [n.license for n in got[1]] == ["MIT"] and got[1][0].start == 12
    assert changed[:got[1][0].end].endswith("copies of the Software")
    assert got[2] == [] and got[3] == []
    assert [(n.license, n.start) for n in got[4]] == [("Apache-2.0", 6000)]


def test_bodies_of_long_licenses_are_known_and_mentions_do_not_count():
    known = licenses.templates(licenses.TEMPLATES)
    for license, passage in licenses.PASSAGES:
        # Made-up line breaks and section numbers, as in a copy of the whole license.
        text = "  3.1. Terms\n" + passage.translate(str.maketrans(" ", "\n", "[]")) + ".\n  3.2. More terms"
        assert {n.license for n in licenses.find_notices(text, known)} == {license}, passage


def test_licenses_are_told_apart():
    known = licenses.templates(licenses.TEMPLATES)
    gpl = ("This program is free software: you can redistribute it and/or modify it under the terms "
           "of the GNU General Public License as published by the Free Software Foundation, either "
           "version {} of the License, or (at your option) any later version.")
    texts = dict((n, t) for n, t in licenses.TEMPLATES)
    for text, expected in [
            ("Released under the BSD License.", ["BSD"]),
            ("Released under the MIT License.", ["MIT"]),
            ("Licensed under CC BY 4.0.", ["CC-BY-4.0"]),
            ("Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0"]),
            ("Licensed under CC BY-NC-SA 4.0.", ["CC-BY-NC-SA-4.0"]),
            (gpl.format(2), ["GPL-2.0"]), (gpl.format(3), ["GPL-3.0"]),
            ("This work is licensed under the GNU General Public License, version 3.", ["GPL-3.0"]),
            ("Licensed under the GNU Lesser General Public License, version 3.", ["LGPL-3.0"]),
            (texts["BSD-2-Clause"], ["BSD-2-Clause"]),
            (texts["BSD-3-Clause"].replace("[", "").replace("]", ""), ["BSD-3-Clause"]),
            (texts["ISC"], ["ISC"]), ("Licensed under the Mozilla Public License 2.0", ["MPL-2.0"]),
            ("Licensed under the Apache License, Version 2.0 or the MIT License.",
             ["Apache-2.0", "MIT"])]:
        assert [n.license for n in licenses.find_notices(text, known)] == expected, text


def test_every_notice_of_a_text_is_found():
    known = licenses.templates(licenses.TEMPLATES)
    permission = dict((n, t) for n, t in licenses.TEMPLATES)["MIT"]
    text = "\n".join(f"Part {i}, Copyright 20{i} Someone. {permission}." for i in range(10, 14))
    found = licenses.find_notices(text, known)
    assert [text[n.start:n.end] for n in found] == [permission] * 4
    assert {n.license for n in found} == {"MIT"}


def test_longest_rising_run_matches_brute_force():
    rng = random.Random(2)
    for _ in range(300):
        values = rng.sample(range(20), rng.randint(0, 9))
        best = max((bin(m).count("1") for m in range(1 << len(values))
                    if (s := [v for i, v in enumerate(values) if m >> i & 1]) == sorted(s)), default=0)
        found = [values[i] for i in licenses.rising(values)]
        assert len(found) == best and found == sorted(found)
