"""The feed parser against a plain-Python reading of the same grammar on random lines."""

import random
import re

from svmframe.sources.feed import FEED_WIDTH, parse_feed_lines

DEC = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
TOKEN = re.compile(r"([+-]?[0-9]+):(" + DEC.pattern + r")")


def python_parse(line):
    text = re.sub(r"[ \r]+$", "", line)
    if text == "" or text.startswith("#"):
        return ("skip", None, None)
    toks = text.split(" ")
    if not DEC.fullmatch(toks[0]):
        return ("bad", "bad_label", None)
    prev = 0
    entries = []
    for t in toks[1:]:
        m = TOKEN.fullmatch(t)
        if not m:
            return ("bad", "bad_token", None)
        i = int(m.group(1))
        if i < 1 or i > FEED_WIDTH:
            return ("bad", "bad_index", None)
        if i <= prev:
            return ("bad", "not_ascending", None)
        prev = i
        v = float(m.group(2))
        if v != 0:
            entries.append((i - 1, v))
    return ("ok", None, entries)


def random_line(rng):
    label = rng.choice(["-1", "+1", "1", "0.5", "x", "", "1e3", "#"])
    toks = []
    idx = 0
    for _ in range(rng.randrange(0, 8)):
        idx += rng.choice([1, 1, 2, 0, -1, 5000000])
        value = rng.choice(["1", "0.0", "0.25", "-3", "4.1e-06", "", "abc", "2.", ".5", "1e"])
        shape = rng.random()
        if shape < 0.8:
            toks.append(f"{idx}:{value}")
        elif shape < 0.9:
            toks.append(str(idx))
        else:
            toks.append(f"{idx}:{value}:{value}")
    sep = rng.choice([" ", " ", " ", "  "])
    tail = rng.choice(["", " ", "\r", " \r "])
    return (label + (sep if toks else "") + sep.join(toks) + tail) if label != "#" else "# note"


def test_random_lines_match_python_reading(spark):
    rng = random.Random(11)
    # Made-up lines, many deliberately malformed.
    lines = [random_line(rng) for _ in range(400)]
    df = spark.createDataFrame([("feed/day_001/c.svm", i, ln) for i, ln in enumerate(lines)], "path string, line_no long, line string")
    got = {r.line_no: r for r in parse_feed_lines(df).collect()}
    for i, ln in enumerate(lines):
        kind, reason, entries = python_parse(ln)
        r = got[i]
        if kind == "skip":
            assert r.kind != "data", ln
            continue
        assert r.reason == reason, (ln, r.reason, reason)
        if kind == "ok":
            assert list(zip(r.indices, r.vals)) == entries, ln
