"""The licence scan against a comparison of every template with every block."""

import random

import pytest

from tessera.llm import license_scan
from tessera.llm.decontamination import words_of

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission
notice shall be included in all copies or substantial portions of the Software."""


def test_join_finds_what_comparing_everything_finds():
    rng = random.Random(1)
    letters = [bytes([c]) for c in b"abcdefghijklmnop"]
    for _ in range(800):
        make = lambda n: b" ".join(rng.choices(letters, k=rng.randint(1, n))).decode()
        phrases, notices = {make(3): "p", make(2): "q"}, {make(12): "r", make(12): "s", make(20): "t"}
        threshold = rng.choice([0.5, 0.8, 0.9, 1.0])
        scanner = license_scan.Scanner(phrases, notices, {w: rng.randint(0, 5) for w in letters}, threshold)
        words = rng.choices(letters + [b"z"] * 30, k=rng.randint(0, 150))
        want = set()
        for start in range(0, len(words), license_scan.STEP):
            block = set(words[start:start + 2 * license_scan.STEP])
            for text, label in notices.items():
                share = len(block & set(words_of(text))) / len(set(words_of(text)))
                if share >= threshold:
                    want.add((label, start, share))
        for text, label in phrases.items():
            size = len(words_of(text))
            want |= {(label, i, 1.0) for i in range(len(words)) if words[i:i + size] == words_of(text)}
        found = [(template.label, i, share) for template, i, share in scanner.scan(words)]
        assert set(found) == want and len(found) == len(want)


def test_licences_of_odd_documents(documents):
    filler = "word " * 5000
    rows = [(1, None), (2, ""), (3, "Released under the MIT License."), (3, "Released under the MIT License."), (None, MIT),
            (4, filler + "GNU general\npublic LICENSE, Apache-License; " + filler + "CC BY-NC 4.0. cc-by"),
            (5, "A general license for the public, by the river."), (6, MIT.replace("hereby", "").replace("\n", " # "))]
    got = sorted((tuple(r) for r in license_scan.license_report(documents(rows)).collect()), key=repr)
    assert got == sorted([
        (1, 0, 0, None, None, "", "", 0.0), (2, 0, 0, None, None, "", "", 0.0), (3, 5, 1, 3, 3, "mit", "mit", 1.0),
        (3, 5, 1, 3, 3, "mit", "mit", 1.0), (None, len(words_of(MIT)), 0, None, None, "", "mit", 1.0),
        (4, 10_013, 4, 5000, 10_011, "apache,cc-by,gpl", "apache,cc-by,gpl", 1.0), (5, 9, 0, None, None, "", "", 0.0),
        (6, len(words_of(MIT)) - 1, 0, None, None, "", "mit", 18 / 19)], key=repr)
    assert license_scan.license_report(documents([])).collect() == []


def test_every_notice_finds_itself_only():
    scanner = license_scan.Scanner(license_scan.PHRASES, license_scan.NOTICES, {})
    for text, label in license_scan.NOTICES.items():
        assert {template.label for template, *_ in scanner.scan(words_of(text))} == {label}
    assert {t.label for t, *_ in scanner.scan(words_of(MIT))} == {"mit"}
    with pytest.raises(ValueError):
        license_scan.Scanner({"": "none"}, {}, {})
