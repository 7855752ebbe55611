"""Where a listed file sits in a class-per-directory corpus tree.

A corpus root holds one directory per class, ``<root>/<class dir>/<file>``.
Files directly under the root (``<root>/<file>``) take the root's own name as
their class. Anything deeper, hidden (``.x`` / ``_x``), half-copied
(``*._COPYING_``) or unreadable is not a document. These rules are plain
column expressions so they run in the scan's code-generated stage and let the
``content IS NOT NULL`` test reach the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAIN_ROOT = "file:/data/corpus/train"
TEST_ROOT = "file:/data/corpus/test"
BOTH_ROOTS = (TRAIN_ROOT, TEST_ROOT)

PARTIAL_SUFFIX = "._COPYING_"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def root_name(root: str) -> str:
    """Last segment of a root URI: ``file:/data/corpus/train`` -> ``train``."""
    return root.rstrip("/").rsplit("/", 1)[-1]


def root_of(path: Column | str, roots: Sequence[str]) -> Column:
    """The root a path lies under, or NULL when it is under none of them."""
    p = _col(path)
    expr = F.lit(None).cast("string")
    for r in reversed(list(roots)):
        r = r.rstrip("/")
        expr = F.when(p.startswith(r + "/"), F.lit(r)).otherwise(expr)
    return expr


def layout(path: Column | str, roots: Sequence[str]) -> Column:
    """Struct describing a path's position below its root.

    Fields: ``root``, ``split`` (root's last segment), ``depth`` (segments
    below the root), ``dir_name`` (NULL for loose files), ``file_name``.
    """
    p = _col(path)
    root = root_of(p, roots)
    rel = F.substring(p, F.length(root) + 2, F.lit(2147483647))
    segs = F.split(rel, "/", -1)
    depth = F.size(segs)
    return F.struct(
        root.alias("root"),
        F.substring_index(root, "/", -1).alias("split"),
        F.when(root.isNotNull(), depth).alias("depth"),
        F.when(depth == 2, F.element_at(segs, 1)).alias("dir_name"),
        F.when(root.isNotNull(), F.element_at(segs, -1)).alias("file_name"),
    )


def _hidden(name: Column) -> Column:
    return name.startswith(".") | name.startswith("_")


def reject_reason(lay: Column, content: Column | str, allow_loose: bool = True) -> Column:
    """First reason a listed entry under a root is not a document, else NULL.

    Reasons, in order: ``nested`` (more than two segments below the root, or a
    loose file when ``allow_loose`` is false), ``hidden`` (directory or file
    name starts with ``.`` or ``_``), ``partial`` (name ends with
    ``._COPYING_``), ``unreadable`` (content is NULL).
    """
    max_depth = 2
    too_deep = (lay["depth"] > max_depth) | (lay["depth"] < (1 if allow_loose else 2))
    hidden = _hidden(lay["file_name"]) | F.coalesce(_hidden(lay["dir_name"]), F.lit(False))
    return (
        F.when(too_deep, F.lit("nested"))
        .when(hidden, F.lit("hidden"))
        .when(lay["file_name"].endswith(PARTIAL_SUFFIX), F.lit("partial"))
        .when(_col(content).isNull(), F.lit("unreadable"))
    )


def doc_class(lay: Column) -> Column:
    """Class of an accepted file: its directory name as written, or the
    root's name for a file directly under the root."""
    return F.coalesce(lay["dir_name"], lay["split"])
