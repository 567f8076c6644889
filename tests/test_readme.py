"""Test that the README examples work and that every query and CLI command is documented."""

import re
import shlex
from pathlib import Path

from offerlab.cli import build_parser
from offerlab.plans.directory import QUERIES

README = (Path(__file__).parents[1] / "README.md").read_text()


def test_python_example_returns_offers(odd):
    (example,), namespace = re.findall(r"```python\n(.*?)```", README, re.S), {}
    exec(
        example, {"transactions": odd.transactions, "requests": odd.requests}, namespace
    )
    assert (
        namespace["top"].columns == ["user_id", "position", "item_id", "score"]
        and namespace["top"].count() > 0
    )


def test_example_commands_parse():
    commands = re.findall(
        r"(?:^offerlab|__main__\.py \\\n) +([a-z-]+ \S*[/_.].*)", README, re.M
    )
    assert len(commands) > 5 and all(
        build_parser().parse_args(shlex.split(command)).run for command in commands
    )


def test_every_query_and_command_is_listed():
    commands = re.findall(r"^    ([a-z-]+)", build_parser().format_help(), re.M)
    assert commands and {*QUERIES, *commands} <= set(
        re.findall(r"^\| `([\w-]+)` \|", README, re.M)
    )
