"""Personal data, all of it made up for the tests, and what only looks like it."""

from __future__ import annotations

import ipaddress
import re

import pytest

from boxpulse.llm.surrogates import GIVEN_NAMES, KINDS, Surrogates, _CHECKS, replace_personal_data

MADE = Surrogates("test key")


def replaced(text: str) -> str:
    return replace_personal_data(text, MADE)[0]


def test_a_person_has_one_surrogate_throughout_a_text():
    text = replaced("Yesterday Smith wrote. Mr. John Smith called. Smith said John Smith was late. MR. SMITH agreed.")
    given, name = re.search(r"Mr\. (\w+) (\w+) called", text).groups()
    assert given in GIVEN_NAMES[1] and given != "John" and name != "Smith"
    assert text == (f"Yesterday {name} wrote. Mr. {given} {name} called. {name} said {given} {name} was late."
                    f" MR. {name.upper()} agreed.")


def test_names_without_a_title_are_found_and_other_capitals_stay():
    text = replaced("Then Anna Miller agreed, and so did Miller's friend. The White House in New York said nothing.")
    given, name = re.match(r"Then (\w+) (\w+) agreed", text).groups()
    assert given in GIVEN_NAMES[0] and given != "Anna" and name != "Miller"
    assert text.endswith(f"and so did {name}'s friend. The White House in New York said nothing.")


@pytest.mark.parametrize("kind, text, value", [
    ("secret", "API_KEY={}", "sk9f8a7d6c5b4e3f"), ("secret", "password: {}.", "hunter2hunter"),
    ("secret", "token = \"{}\"", "b44e15e09fd311c3cf3163b66d5a9875b883d8ce"), ("social", "SSN {}, born", "219-09-9999"),
    ("iban", "pay to {}.", "DE89 3704 0044 0532 0130 00"), ("iban", "({})", "GB82WEST12345698765432"),
    ("address6", "host {} is down", "2001:db8:85a3::8a2e:370:7334"), ("address6", "from {}", "2001:DB8:0:0:8:800:200C:417A"),
    ("card", "card {}!", "4111-1111-1111-1111"), ("email", "write to {}.", "jo.doe@mail.example.com")])
def test_values_are_found_and_keep_their_format(kind, text, value):
    new, counts = replace_personal_data(text.format(value), MADE)
    before, after = text.split("{}")
    other = new.removeprefix(before).removesuffix(after)
    assert counts == {kind: 1} and other != value and new == before + other + after
    assert re.sub(r"\w", "x", other) == re.sub(r"\w", "x", value)
    assert kind not in _CHECKS or _CHECKS[kind](other)
    assert kind == "secret" or re.fullmatch(KINDS[kind], other)
    assert kind != "address6" or ipaddress.ip_address(other)


def test_what_only_looks_like_personal_data_stays():
    text = ("At 1736510400123 order 4111111111111112 shipped; std::vector, a::b, 12:30:45, part 219-00-9999, password: required,"
            " DE00 3704 0044 0532 0130 00")
    assert replace_personal_data(text, MADE) == (text, {})


def test_addresses_at_one_host_stay_at_one_host():
    hosts = re.findall(r"@([\w.]+)", replaced("a.one@mail.example.com, b.two@mail.example.com, a.one@news.example.com"))
    assert hosts[0] == hosts[1] != hosts[2]
