"""What licences say of themselves: short statements, and the passages that only one licence has."""

from __future__ import annotations

#: Names as a statement gives them, by label.
NAMES = {
    "mit": "MIT License",
    "apache": "Apache License",
    "bsd": "BSD License",
    "isc": "ISC License",
    "gpl": "GNU General Public License",
    "lgpl": "GNU Lesser General Public License",
    "agpl": "GNU Affero General Public License",
    "mpl": "Mozilla Public License",
}
STATEMENTS = ("licensed under the", "released under the", "distributed under the", "available under the")

#: Creative Commons licences by the parts of their short name.
COMMONS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nc": "Attribution-NonCommercial",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

#: Passages of licences and of their notices. What several licences share, such as warranty terms, is left out.
PASSAGES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
            "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
            "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so"),
    ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
               "in compliance with the License. You may obtain a copy of the License at"),
    ("apache", "See the License for the specific language governing permissions and limitations under the License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("bsd", "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
            "the following disclaimer in the documentation and/or other materials provided with the distribution"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted, provided that the above copyright notice and this permission notice appear in all "
            "copies"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License as "
            "published by the Free Software Foundation"),
    ("lgpl", "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
             "published by the Free Software Foundation"),
    ("agpl", "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
             "published by the Free Software Foundation"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("cc0", "has waived all copyright and related or neighboring rights"),
)


def templates() -> list[tuple[str, str]]:
    """(label, text) of every statement and passage."""
    stated = [(label, f"{verb} {name}") for label, name in NAMES.items() for verb in STATEMENTS]
    commons = [(f"cc-{code}", text) for code, name in COMMONS.items()
               for text in (f"licensed under CC {code}", f"licensed under a Creative Commons {name}")]
    return [*stated, *commons, *PASSAGES]
