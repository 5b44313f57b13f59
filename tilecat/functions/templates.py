"""Catalog key templates.

A template such as ``x_{x}/y_{y}`` names one catalog level.  A key is matched against
``{prefix}/<template>/{}`` and, failing that, against ``<template>/{}``.  Every field matches
one or more characters, shortest first, ``/`` included; ``{name:N}`` needs at least N
characters; letters match ignoring case.  The catalog prefix is the matched pattern without
the trailing ``/{}``, with fields replaced by the matched text and literals taken from the
template.  Templates become anchored Java regular expressions, built once on the driver.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD = re.compile(r"\{([^{}:]*)(?::([^{}]*))?\}")

# Case-insensitive (Unicode aware) and dot-matches-all, anchored on the whole key.
_FLAGS = "(?isu)"


def _quote(text: str) -> str:
    return "" if not text else r"\Q" + text.replace(r"\E", r"\E\\E\Q") + r"\E"


def _field_regex(group: int, spec: str | None) -> str:
    if spec and spec.isdigit() and int(spec) > 1:
        return f"(?<g{group}>.{{{int(spec)},}}?)"
    return f"(?<g{group}>.+?)"


def _replacement_literal(text: str) -> str:
    return text.replace("\\", "\\\\").replace("$", "\\$")


def compile_template(template: str, with_prefix: bool) -> tuple[str, str]:
    """Return ``(regex, replacement)`` for ``regexp_replace`` that renders the prefix."""
    regex = [_FLAGS, "^"]
    repl = []
    group = 0
    if with_prefix:
        group += 1
        regex.append(f"(?<g{group}>.+?)/")
        repl.append(f"${{g{group}}}/")
    pos = 0
    for m in _FIELD.finditer(template):
        literal = template[pos:m.start()]
        regex.append(_quote(literal))
        repl.append(_replacement_literal(literal))
        group += 1
        regex.append(_field_regex(group, m.group(2)))
        repl.append(f"${{g{group}}}")
        pos = m.end()
    tail = template[pos:]
    regex.append(_quote(tail))
    repl.append(_replacement_literal(tail))
    regex.append("/(.+?)$")
    return "".join(regex), "".join(repl)


def template_prefix(key: Column, template: str) -> Column:
    """The rendered catalog prefix of ``key`` for one template, or NULL when it does not match."""
    rx1, rp1 = compile_template(template, with_prefix=True)
    rx2, rp2 = compile_template(template, with_prefix=False)
    # A rendered prefix is always shorter than the key (it drops the trailing '/{}'),
    # so an unchanged result means the pattern did not match.
    r1 = F.regexp_replace(key, rx1, rp1)
    r2 = F.regexp_replace(key, rx2, rp2)
    return F.when(r1 != key, r1).when(r2 != key, r2)


def template_prefixes(key: Column, templates: list[str]) -> Column:
    """``array<string>`` of the prefixes of every template level, in order (NULL entries on misses)."""
    return F.array(*[template_prefix(key, t) for t in templates]) if templates else F.array().cast("array<string>")
