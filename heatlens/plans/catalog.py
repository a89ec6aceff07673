"""Every ready-made query by name, for the command line."""

from __future__ import annotations

import inspect

from heatlens.plans import bags, batches, heat, jobs, models, quality, streams, tags, text, windows

MODULES = (heat, batches, windows, quality, tags, text, bags, models, jobs, streams)

# Plan functions that are building blocks rather than queries of their own.
HELPERS = {"word_counts", "error_lines"}


def all_queries() -> dict:
    """Public ``(spark, data_dir)`` functions of the plan modules, by name."""
    out = {}
    for mod in MODULES:
        for name, fn in vars(mod).items():
            if (inspect.isfunction(fn) and fn.__module__ == mod.__name__ and not name.startswith("_")
                    and name not in HELPERS
                    and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]):
                out[name] = fn
    return out
