"""Surrogates of names and numbers in many forms, and the toxicity grammar. All people are invented."""

from __future__ import annotations

import itertools
import random
from types import SimpleNamespace

import pytest

from dailypulse.llm import surrogates, toxicity
from dailypulse.llm.surrogates import moved, permuted, replace_entities, surrogate, surrogate_secret


@pytest.mark.parametrize("size", [2, 3, 21, 100, 5000])
def test_moving_is_one_for_one_and_never_stays(size):
    key = b"key"
    assert sorted(moved(v, size, key) for v in range(size)) == list(range(size))
    assert all(moved(v, size, key) != v for v in range(size))
    assert all(permuted(permuted(v, size, key), size, key, back=True) == v for v in range(size))


@pytest.mark.parametrize(
    "name", ["Łukasz", "Żak", "O'Brien", "Smith-Jones", "王伟明", "Ωμέγας", "Иванова", "Li", "Éa", "김"]
)
def test_names_of_any_script_change_but_keep_their_form(name):
    new = surrogate("name", name, b"key")
    assert new != name and len(new) == len(name)
    for old, letter in zip(name, new, strict=True):
        assert old.isalpha() == letter.isalpha() and old.isupper() == letter.isupper()
        assert old == letter or surrogates.class_of(old) == surrogates.class_of(letter)
    text, found = replace_entities(f"Then Mr {name} left.", b"key")
    assert text == f"Then Mr {new} left." or len(name) == 1
    assert len(found) == (len(name) > 1)


@pytest.mark.parametrize("phone", ["+44 20 7946 0958", "+49 30 901820", "+1 (415) 555-0132", "(415) 555-0132"])
def test_phone_numbers_keep_their_form(phone):
    text, found = replace_entities(f"Call {phone}, please", b"key")
    assert len(found) == 1 and phone not in text
    assert [c if not c.isdigit() else "0" for c in text] == [
        c if not c.isdigit() else "0" for c in f"Call {phone}, please"
    ]


@pytest.mark.parametrize("number", ["021-345-6789", "4012 8888 8888 1881"])
def test_numbers_keep_the_digits_of_their_script(number):
    # Made-up numbers, once in ASCII and once in Arabic-Indic digits.
    arabic = str.maketrans("0123456789", "٠١٢٣٤٥٦٧٨٩")
    text, found = replace_entities(f"{number} / {number.translate(arabic)}", b"key")
    plain, other = text.split(" / ")
    assert plain != number and other == plain.translate(arabic)
    assert len(found) == 2 and found[0] == found[1]


def test_very_long_secrets_change_throughout():
    # A made-up secret.
    value = "aB3x" * 5000
    new = surrogate("secret", value, b"key")
    assert len(new) == len(value)
    assert all(new[i : i + 50] != value[i : i + 50] for i in range(0, len(value), 50))


@pytest.mark.parametrize(("master", "fixed"), [("local[4]", True), ("spark://host:7077", False), ("yarn", False)])
def test_a_session_without_a_secret_keeps_one(master, fixed):
    def session(**settings):
        conf = SimpleNamespace(get=settings.get, set=settings.__setitem__)
        return SimpleNamespace(conf=conf, sparkContext=SimpleNamespace(master=master))

    first, second = session(), session()
    assert surrogate_secret(first) == surrogate_secret(first) != ""
    assert (surrogate_secret(first) == surrogate_secret(second)) == fixed
    assert surrogate_secret(session(**{surrogates.SECRET_CONF: "own"})) == "own"


def test_composed_grammar_equals_its_parts_in_turn():
    symbols = ["insult", "threat", "target", "negation", "report", "other", "end"]
    rng = random.Random(1)
    streams = [list(s) for s in itertools.product(symbols, repeat=3)]
    streams += [rng.choices(symbols, k=40) for _ in range(200)]
    for stream in streams:
        machine = toxicity.Composition(toxicity.GRAMMAR)
        state, composed = machine.start, []
        for symbol in stream:
            state, out = machine.step(state, symbol)
            composed.append(out)
        for part in toxicity.GRAMMAR:
            at, output = 0, []
            for symbol in stream:
                at, out = part.step(at, symbol)
                output.append(out)
            stream = output
        assert composed == stream


@pytest.mark.parametrize(
    ("text", "threats", "denied"),
    [
        ("I will kill you", 1, 0),
        ("kill yourself", 1, 0),
        ("you kill", 1, 0),
        ("they never kill you", 0, 1),
        ("kill the lights. You", 0, 0),
    ],
)
def test_threats_before_and_after_their_target(text, threats, denied):
    model = toxicity.ToxicityModel({}, [0.0] * toxicity.EVIDENCE, 0.0)
    evidence = dict(zip(toxicity.OUTPUTS, model.evidence(text)[1:], strict=True))
    assert (evidence["aimed threat"] > 0, evidence["denied"] > 0) == (threats > 0, denied > 0)
