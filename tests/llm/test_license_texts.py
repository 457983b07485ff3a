"""Standard licence texts, wrapped and commented as they are in files. Names and code are made up."""

import textwrap

import pytest

from courtline.llm.license_texts import PASSAGES, TITLES
from courtline.llm.licenses import scan_licenses


def commented(text, mark, width):
    return "\n".join(f"{mark} {line}" for line in textwrap.wrap(" ".join(text.split()), width))


def as_used(name, text):
    """A text with the changes that projects make to it."""
    return (text.replace("COPYRIGHT HOLDERS AND CONTRIBUTORS", "REGENTS AND CONTRIBUTORS").replace("program is free software;", "program is free software:")
            .replace("the copyright holder nor", "the Example University nor").replace("and/or distribute", "and distribute"))


def test_standard_texts_are_told_apart(spark):
    files, expected = [], {}
    for i, (name, text) in enumerate(PASSAGES):
        for mark, width in (("", 72), (" *", 60), ("#", 78)):
            path = f"p{i}/{width}.c"
            head = f"{mark} Copyright (c) 2020, The Example Authors\n{mark} All rights reserved.\n{mark}\n"
            files.append((path, head + commented(as_used(name, text), mark, width) + ".\n\nint main() { return 0; }\n" * 40))
            expected[path] = name
    for i, (name, title) in enumerate(TITLES):
        version = title.index("ersion") - 1
        path = f"t{i}/COPYING"
        files += [(path, f"   {title[:version]}\n      {title[version:]}\n\n Everyone may copy this license document.\n" + "Terms of it follow.\n" * 300),
                  (f"t{i}/src/a.c", "int a;")]
        expected |= {path: name, f"t{i}/src/a.c": name}
    files += [("own/secret.c", "Copyright 2020 Example. \nAll rights reserved.\nint x;"), ("own/none.c", "int x;")]
    expected |= {"own/secret.c": "Proprietary", "own/none.c": None}
    got = {r.path: r.license for r in scan_licenses(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == expected


@pytest.mark.parametrize("rows", [[], [("LICENSE", None)], [(None, "")]])
def test_nothing_to_find(spark, rows):
    found = scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()
    assert [(r.path, r.license) for r in found] == [(path, None) for path, _ in rows]
