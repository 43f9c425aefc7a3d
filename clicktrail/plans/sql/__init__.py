"""DuckDB statements of what some jobs return, over the shop's tables
registered as views under their names. They state each result independently
of the Spark code and serve as its test.

Shared fragments are written as ``{name}`` and expanded from ``name.sql``:
``{clean_log}`` gives the common table expressions ``clean0`` (parsed rows)
and ``clean`` (kept rows with their position in the session);
``{preprocessed}`` adds ``pre`` (the default one-pass filter recipe);
``{split_log}`` adds ``split`` (sessions by end time, embargo day dropped),
``train`` and ``vocab`` (first-seen dense ids of the train items);
``{windows}`` adds the drift windows ``ref`` and ``cur`` of the clean log;
``{graph_log}`` adds ``graphs`` (graph examples of every prefix of every
split, unknown items removed from validation and test), ``train_graphs``, and
``popularity`` and ``transitions`` counted over the training examples; ``{valid_requests}``
(after ``{split_log}``) adds ``requests`` (parsed and checked), ``valid``,
``req_items`` (one row per requested item) and ``encoded``; ``{drift_checks}``
adds ``psi``, ``checks`` (the seven graded drift checks) and ``overall``.
"""

from __future__ import annotations

from importlib import resources


def _text(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


FRAGMENTS = ("drift_checks", "graph_log", "valid_requests", "windows", "split_log", "preprocessed", "clean_log")


def statement(name: str) -> str:
    """The DuckDB statement stored as ``<name>.sql``, with its fragments expanded."""
    text = _text(name)
    for fragment in FRAGMENTS:
        text = text.replace("{%s}" % fragment, _text(fragment).strip())
    return text


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql") and p.name[:-4] not in FRAGMENTS)
