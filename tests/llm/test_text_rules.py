"""Functions on single texts, against plain restatements of what they promise."""

import random
import re
import textwrap

import pytest

from tessera.llm import chat_format, decontamination, quality_rules

WORDS = re.compile("[^\x20\x09-\x0d]+")


def texts(seed, parts, n, size=14):
    rng = random.Random(seed)
    return ["".join(rng.choices(parts, k=rng.randint(0, size))) for _ in range(n)]


def test_quality_figures_match_a_plain_count():
    for text in texts(1, ["a", "b ", " ", "\n", "#", "|", "é\x85", "c d ", "\x1c"], 3000, 30):
        words, seen, dup = WORDS.findall(text), set(), 0
        for line in text.split("\n"):
            if WORDS.search(line):
                dup += line in seen
                seen.add(line)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        inside = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 3)}
        found = quality_rules.judge(text)
        assert found[:5] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(inside))


def fault(line):
    return quality_rules.line_faults([line])[0]


def test_lines_fail_by_their_rule():
    prose = "The river was high that spring, and the ferry did not run."
    assert fault(prose) is None
    assert fault("Chapter two") is None
    assert fault("home | news | sport | weather | contact |") == "navigation"
    assert fault("BUY!! NOW!! CHEAP!! WATCHES!!") == "punctuation"
    assert fault("one two three four five six seven eight nine") == "punctuation"
    for notice in ("This text is licensed under some terms.", "© 2019 Muster GmbH", "Alle Rechte vorbehalten.", "CC BY-SA 4.0",
                   "Escríbanos: info@example.org o www.example.org/contacto"):
        assert fault(notice) == "boilerplate", notice


def test_wrapped_prose_and_other_scripts_stay():
    rng = random.Random(9)
    sentence = lambda: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(1, 9))) for _ in range(40)) + "."
    prose = " ".join(sentence() for _ in range(8))
    for width in (40, 70, 100):
        wrapped = textwrap.fill(prose, width)
        assert quality_rules.judge(wrapped)[6:] == (True, 0, wrapped)
    hindi, greek = "नदी उस साल बहुत ऊँची थी और नाव कई दिनों तक नहीं चली।", "Γιατί το ποτάμι ήταν τόσο ψηλά εκείνη την άνοιξη στο χωριό;"
    assert quality_rules.line_faults([hindi, greek]) == [None, None]


def test_lists_among_prose_still_go():
    prose = "\n".join(f"Line{i} tells a{i} new b{i} thing c{i} today, and that took quite a while d{i} to write." for i in range(20))
    junk = "cheap watches bags shoes rings phones cars boats"
    assert quality_rules.judge(prose + "\n" + junk + "\n" + prose.replace("tells", "said"))[7] == len(junk.replace(" ", ""))


def test_a_document_goes_when_its_lines_held_too_much():
    prose = "\n".join(f"Line{i} tells a{i} new b{i} thing c{i} today." for i in range(12))
    menu = "home | news | sport | weather | contact |"
    assert quality_rules.judge(prose + "\n" + menu)[6:] == (True, 32, prose)
    assert quality_rules.judge(prose + ("\n" + menu) * 9)[6] is False
    assert quality_rules.judge("")[5:7] == (True, False)


def test_automaton_finds_what_brute_force_finds():
    rng = random.Random(3)
    for _ in range(1500):
        window = rng.choice([2, 3, 4])
        items = tuple((str(i), " ".join(rng.choices("abc", k=rng.randint(0, 7)))) for i in range(rng.randint(0, 5)))
        doc = rng.choices("abcz", k=rng.randint(0, 14))
        hit, names = set(), set()
        for name, text in items:
            words = text.split()
            n = min(window, len(words))
            for i in range(len(words) - n + 1 if n else 0):
                for j in range(len(doc) - n + 1):
                    if doc[j:j + n] == words[i:i + n]:
                        hit |= set(range(j, j + n))
                        names.add(name)
        spans, found = decontamination.SuffixAutomaton(items, window).hits([w.encode() for w in doc])
        assert {i for a, b in spans for i in range(a, b)} == hit and found == names


def test_cut_words_leaves_a_gap_mark():
    assert decontamination.cut_words("The cat sat, on the Mat today.", [(1, 3), (2, 4)]) == "The \n…\n the Mat today."


def test_turns_read_back_whatever_they_say():
    # Made-up turns that imitate the template's own control strings.
    parts = ["\\", "### ", "</turn>", "\n", "a", ":", "### user:\n", "\\</turn>\n", "assistant"]
    for role, text in zip(texts(4, parts, 5000, 4), texts(5, parts, 5000, 9)):
        formatted = chat_format.render(role, text)
        first, second = chat_format.parse(formatted * 2)
        assert first[:2] == second[:2] == (role, text)
        assert chat_format.unescape(formatted[first.start:first.stop]) == text


def test_broken_formatted_text_is_refused():
    for broken in ("hello", "### user:\nhi", "### user:\nhi\n</turn>x", "### user:\n### a:\nhi\n</turn>\n"):
        with pytest.raises(ValueError):
            chat_format.parse(broken)
