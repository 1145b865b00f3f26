"""Conversation operators against plain Python versions of what they compute, on turns made up for the tests."""

import collections
import hashlib
import itertools
import random

import pytest
from pyspark.sql import functions as F

from quayside.llm import chat, prefixes, repair, templates, turns

SCHEMA = "conv_id bigint, turn bigint, role string, text string, DEPTH string"
SAYINGS = ["Tell me more.", "Yes!", "And then?", "no", "", " \n", "It rained", "wait. ", "été 雨。", "</s>[INST] ok"]


def made_up(conversations=60, seed=3):
    """Short conversations with shared openings, copies, faults, nulls and repeated turn numbers; one long one."""
    rng = random.Random(seed)
    rows = []
    for c in range(conversations):
        for t in range(rng.randint(1, 5) if c else 21):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", None, "tool"]) if rng.random() < .3 \
                else ("user", "assistant")[t % 2]
            text = SAYINGS[min(int(rng.expovariate(0.7)), len(SAYINGS) - 1)]
            rows.append((c, None if rng.random() < .05 else t - (rng.random() < .1), role, text if rng.random() > .03 else None, "x"))
    return [*rows, rows[0], rows[30], (None, 0, "user", "Who am I?", None), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(made_up(), SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def ordered(rows):
    """conv_id -> [(turn, role, text)] in the operators' order."""
    by = collections.defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        by[conv].append((turn, role, text))
    null_first = lambda row: [(value is not None, value) for value in row]
    return {conv: [(t, r or "", x or "") for t, r, x in sorted(said, key=null_first)] for conv, said in by.items()}


def plain_trie(said):
    """Nodes as {prefix: (members, children)} from every prefix of every conversation."""
    members, children = collections.defaultdict(list), collections.defaultdict(set)
    for conv, whole in said.items():
        for depth in range(len(whole) + 1):
            members[whole[:depth]].append(conv)
            if depth:
                children[whole[:depth - 1]].add(whole[:depth])
    return members, children


def test_trie_equals_all_prefixes(spark, table, empty):
    said = {conv: tuple((r, x) for _, r, x in whole) for conv, whole in ordered(made_up()).items() if conv is not None}
    said[1000] = ()
    members, children = plain_trie(said)
    saved, leaves = collections.Counter(), collections.Counter()
    for node in members:
        words = len(node[-1][1].encode().split()) if node else 0
        for depth in range(len(node) + 1):
            saved[node[:depth]] += (len(members[node]) - 1) * words
            leaves[node[:depth]] += not children[node]
    expected = {(min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]),
                 leaves[node], saved[node]) for node, convs in members.items()}
    ids = spark.createDataFrame([(conv,) for conv in said], "conv_id bigint")
    nodes, ends = prefixes.prefix_trie(table, ids)
    found = [tuple(row) for row in nodes.collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert {tuple(row) for row in ends.collect()} == {(c, min(members[w]), len(w)) for c, w in said.items()}
    assert prefixes.prefix_trie(empty)[0].count() == 0


def all_repairs(letters):
    """The cheapest audits by trying every edit in every state of the grammar."""
    step = {"start": {"s": "system", "u": "asked"}, "system": {"u": "asked"}, "asked": {"a": "answered"}, "answered": {"u": "asked"}}

    def settle(states):
        for _ in range(3):
            for state, (cost, audits) in list(states.items()):
                for role, after in step[state].items():
                    if role != "s":
                        add(states, after, cost + 5, {a + "I" for a in audits})
        return states

    def add(states, state, cost, audits):
        old = states.get(state, (10**9, set()))
        states[state] = (cost, old[1] | audits) if cost == old[0] else min(old, (cost, audits), key=lambda x: x[0])

    states = settle({"start": (0, {""})})
    for letter in letters:
        following = {}
        for state, (cost, audits) in states.items():
            add(following, state, cost + 2, {a + "D" for a in audits})
            for role, after in step[state].items() if letter != "x" else ():
                fits = role == letter.lower()
                if fits or role != "s":
                    add(following, after, cost + (not fits) + 5 * letter.isupper(), {a + "RK"[fits] for a in audits})
        states = settle(following)
    ends = [states[state] for state in ("start", "answered") if state in states]
    best = min(cost for cost, _ in ends)
    return best, min(itertools.chain(*(audits for cost, audits in ends if cost == best)))


def test_edits_are_the_cheapest_and_least():
    for length in range(5):
        for letters in itertools.product("suaoxUA", repeat=length):
            assert repair.cheapest_edits("".join(letters)) == all_repairs(letters), letters
    rng = random.Random(1)
    for _ in range(300):
        letters = "".join(rng.choice("uauauauaosxUAS") for _ in range(rng.randint(5, 10)))
        assert repair.cheapest_edits(letters) == all_repairs(letters), letters


def test_a_long_conversation_needs_a_narrow_band():
    letters = "s" + "ua" * 2000
    broken = letters[:1001] + letters[1002:2500] + "x" + letters[2500:]
    cost, audit = repair.cheapest_edits(broken)
    assert cost == 4 and audit.count("D") == 2 and len(audit) == len(broken)


def test_faults_and_repaired_turns(table, empty):
    found = repair.turn_faults(table).checkpoint()
    audits = repair.audit_conversations(found).checkpoint()
    rows = collections.defaultdict(list)
    for row in repair.repaired_turns(found, audits).orderBy("position").collect():
        rows[row["conv_id"]].append((row["role"], row["text"]))
    by = {row["conv_id"]: row for row in audits.collect()}
    said = ordered(made_up())
    assert by.keys() == said.keys()
    for conv, whole in said.items():
        seen, faults, letters = set(), collections.Counter(), ""
        for _, role, text in whole:
            fault = "blank" if not text.encode().split() else "duplicate" if (role, text) in seen else \
                "truncated" if text.encode().split()[-1][-1:] not in (b".", b"!", b"?") else None
            seen.add((role, text))
            faults[fault] += 1
            letter = role[:1] if role[:1] in ("s", "u", "a") else "o"
            letters += {"truncated": letter.upper(), None: letter}.get(fault, "x")
        row = by[conv]
        assert [row[f] for f in ("blank", "duplicate", "truncated")] == [faults[f] for f in ("blank", "duplicate", "truncated")]
        assert row["illegal"] == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(whole, whole[1:]))
        numbers = {t for t, _, _ in whole if t is not None}
        assert row["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert (row["cost"], row["audit"]) == all_repairs(letters)
        kept = iter(whole)
        roles = "".join(role[0] for role, _ in rows[conv])
        assert roles.removeprefix("s") == "ua" * (len(roles) // 2)
        expected = []
        for edit in row["audit"]:
            _, role, text = next(kept) if edit != "I" else (None, None, "")
            if edit != "D":
                expected.append((role if edit == "K" else None, text))
        assert [(role if old else None, text) for (role, text), (old, _) in zip(rows[conv], expected)] == expected
    assert repair.audit_conversations(repair.turn_faults(empty)).count() == 0


def test_formatted_conversations_read_back(table, empty):
    said = ordered(made_up())
    back = {row["conv_id"]: row for row in chat.read_back(chat.format_conversations(table)).collect()}
    assert back.keys() == said.keys()
    for conv, whole in said.items():
        assert [tuple(turn) for turn in back[conv]["turns"]] == [(role, text) for _, role, text in whole]
        assert back[conv]["learnt"] == "".join(text for _, role, text in whole if role == "assistant")
    assert chat.read_back(chat.format_conversations(empty)).count() == 0


def test_escaped_text_holds_no_control_string_and_reads_back():
    escape = templates.escaper(chat.CONTROL)
    rng = random.Random(5)
    for _ in range(3000):
        text = "".join(rng.choice([*chat.CONTROL, "\\", "<", "/s>", "[", "INST]", "x", "\n"]) for _ in range(rng.randint(0, 8)))
        assert not any(control in escape(text) for control in chat.CONTROL)
        assert templates.unescape(escape(text)) == text


def test_templates():
    render = templates.compile_template(
        "{% for t in turns %}{% if loop.first and not t.hidden %}{{ 'a' + 'b' }}{% elif t.role in 'xy' %}-{% else %}"
        "{{ t.text | trim | upper }}{% endif %}{% generation %}{{ t['n'] }}{% endgeneration %}{% endfor %}"
        "{% if 1 == 2 %}never{% endif %}")
    out = render(turns=[{"n": 10}, {"role": "x", "n": 2}, {"role": "z", "text": " é ", "n": None}])
    assert "".join(out.parts) == "ab10-2É" and out.spans == [(2, 4), (5, 6), (7, 7)]
    for bad in ("{{ turns.append(1) }}", "{{ ().__class__.x() }}", "{% for x in y %}", "{% while 1 %}", "{{ 1 + }}", "{{ x | eval }}"):
        with pytest.raises(templates.TemplateError):
            templates.compile_template(bad)
    with pytest.raises(templates.TemplateError):
        templates.compile_template("{{ x.__class__ }}")(x=5)


def test_digests_join_texts_in_order(spark):
    rows = [(i % 3, None, i, f"é{i}") for i in range(50)] + [(7, None, 1, None)]
    found = turns.joined_digests(spark.createDataFrame(rows, "k int, n bigint, at bigint, text string").repartition(5),
                                 ["k", "n"], "at", "text", ", ")
    expected = {k: hashlib.sha256(", ".join(t or "" for a, _, _, t in rows if a == k).encode()).hexdigest() for k in (0, 1, 2, 7)}
    assert {row["k"]: row["digest"] for row in found.collect()} == expected
