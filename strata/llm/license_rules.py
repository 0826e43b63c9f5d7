"""Signature rules for software and content licenses.

Texts are matched as lower-case words with one space between them, so "Apache-2.0" reads "apache 2 0". Each
line of ``LICENSES`` gives a label, its identifier, its names and its addresses as regular expressions over such words; with the
phrases of ``FORMS`` they make the rules. ``SHORT_NAMES`` come in the same phrases as names do, and ``PASSAGES`` stand in the
license texts themselves.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

#: label | identifier | name | address
LICENSES = """
mit | mit | mit (?:open source )?licen[sc]e | opensource org licen[sc]es mit
mit-0 | mit 0 | mit no attribution(?: licen[sc]e)? | opensource org licen[sc]es mit 0
apache-2 | apache 2 0 | apache(?: software)? licen[sc]e(?: version| v)? ?2(?: 0)? | apache org licen[sc]es licen[sc]e 2 0
apache-1.1 | apache 1 1 | apache(?: software)? licen[sc]e(?: version| v)? ?1 1 | apache org licen[sc]es licen[sc]e 1 1
apache-1 | apache 1 0 | apache(?: software)? licen[sc]e(?: version| v)? ?1 0 | apache org licen[sc]es licen[sc]e 1 0
gpl-3 | gpl 3 0(?: only| or later)? | gnu general public licen[sc]e(?: as published by the free software foundation)?(?: either)?(?: version| v) ?3(?: 0)? | gnu org licen[sc]es gpl 3 0
gpl-2 | gpl 2 0(?: only| or later)? | gnu general public licen[sc]e(?: as published by the free software foundation)?(?: either)?(?: version| v) ?2(?: 0)? | gnu org licen[sc]es (?:old licen[sc]es )?gpl 2 0
gpl | gpl | gnu (?:general public licen[sc]e|gpl) | gnu org licen[sc]es gpl
lgpl-3 | lgpl 3 0(?: only| or later)? | gnu lesser general public licen[sc]e(?: version| v) ?3(?: 0)? | gnu org licen[sc]es lgpl 3 0
lgpl-2.1 | lgpl 2 1(?: only| or later)? | gnu lesser general public licen[sc]e(?: version| v) ?2 1 | gnu org licen[sc]es (?:old licen[sc]es )?lgpl 2 1
lgpl | lgpl | gnu (?:lesser|library) general public licen[sc]e | gnu org licen[sc]es lgpl
agpl-3 | agpl 3 0(?: only| or later)? | gnu affero general public licen[sc]e(?:(?: version| v) ?3(?: 0)?)? | gnu org licen[sc]es agpl(?: 3 0)?
gfdl | gfdl 1 [123](?: only| or later)? | gnu free documentation licen[sc]e | gnu org (?:copyleft|licen[sc]es) fdl
bsd-2 | bsd 2 clause | (?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd) licen[sc]e | opensource org licen[sc]es bsd 2 clause
bsd-3 | bsd 3 clause | (?:bsd 3 clause|3 clause bsd|new bsd|revised bsd|modified bsd) licen[sc]e | opensource org licen[sc]es bsd 3 clause
bsd-4 | bsd 4 clause | (?:bsd 4 clause|4 clause bsd|original bsd) licen[sc]e | spdx org licen[sc]es bsd 4 clause
bsd | 0bsd | bsd(?: style)? licen[sc]e | opensource org licen[sc]es 0bsd
isc | isc | isc licen[sc]e | opensource org licen[sc]es isc
mpl-2 | mpl 2 0 | mozilla public licen[sc]e(?: version| v)? ?2(?: 0)? | mozilla org (?:en us )?mpl 2 0
mpl-1.1 | mpl 1 1 | mozilla public licen[sc]e(?: version| v)? ?1 1 | mozilla org (?:en us )?mpl 1 1
epl-2 | epl 2 0 | eclipse public licen[sc]e(?: version| v)? ?2(?: 0)? | eclipse org legal epl (?:2 0|v20)
epl-1 | epl 1 0 | eclipse public licen[sc]e(?: version| v)? ?1 0 | eclipse org legal epl v10
cddl | cddl 1 [01] | common development and distribution licen[sc]e | opensource org licen[sc]es cddl 1 0
eupl | eupl 1 [012] | european union public licen[sc]e | joinup ec europa eu (?:software )?page eupl
artistic-2 | artistic 2 0 | artistic licen[sc]e(?: version| v)? ?2(?: 0)? | opensource org licen[sc]es artistic 2 0
zlib | zlib | zlib(?: libpng)? licen[sc]e | opensource org licen[sc]es zlib
boost | bsl 1 0 | boost software licen[sc]e | boost org licen[sc]e 1 0
unlicense | unlicense | (?:the unlicense|free and unencumbered software released into the public domain) | unlicense org
wtfpl | wtfpl | do what the fuck you want to public licen[sc]e | wtfpl net
postgresql | postgresql | postgresql licen[sc]e | opensource org licen[sc]es postgresql
python-2 | python 2 0 | python software foundation licen[sc]e | docs python org (?:3 )?licen[sc]e
openssl | openssl | openssl licen[sc]e | openssl org source licen[sc]e
ms-pl | ms pl | microsoft public licen[sc]e | opensource org licen[sc]es ms pl
ofl | ofl 1 1 | sil open font licen[sc]e | scripts sil org ofl
odbl | odbl 1 0 | open (?:data commons open )?database licen[sc]e | opendatacommons org licen[sc]es odbl
odc-by | odc by 1 0 | open data commons attribution licen[sc]e | opendatacommons org licen[sc]es by
pddl | pddl 1 0 | public domain dedication and licen[sc]e | opendatacommons org licen[sc]es pddl
cc0 | cc0(?: 1 0)? | (?:cc0|cc zero)(?: 1 0)?(?: universal)?(?: public domain dedication| licen[sc]e)? | creativecommons org publicdomain zero
cc-by-nc-nd | cc by nc nd(?: [1234] [05])? | (?:cc by nc nd|creative commons attribution non ?commercial no ?deriv(?:ative)?s)(?: [1234] [05])? | creativecommons org licen[sc]es by nc nd
cc-by-nc-sa | cc by nc sa(?: [1234] [05])? | (?:cc by nc sa|creative commons attribution non ?commercial share ?alike)(?: [1234] [05])? | creativecommons org licen[sc]es by nc sa
cc-by-nc | cc by nc(?: [1234] [05])? | (?:cc by nc|creative commons attribution non ?commercial)(?: [1234] [05])? | creativecommons org licen[sc]es by nc
cc-by-nd | cc by nd(?: [1234] [05])? | (?:cc by nd|creative commons attribution no ?deriv(?:ative)?s)(?: [1234] [05])? | creativecommons org licen[sc]es by nd
cc-by-sa | cc by sa(?: [1234] [05])? | (?:cc by sa|creative commons attribution share ?alike)(?: [1234] [05])? | creativecommons org licen[sc]es by sa
cc-by | cc by [1234] [05] | (?:cc by [1234] [05]|creative commons attribution)(?: [1234] [05])?(?: international)?(?: licen[sc]e)? | creativecommons org licen[sc]es by
all-rights-reserved | licenseref proprietary | all rights reserved | licenseref all rights reserved
"""

#: label | name as it is written for short
SHORT_NAMES = """
gpl-3 | (?:gnu )?gpl(?: version| v|v)? ?3(?: 0)?
gpl-2 | (?:gnu )?gpl(?: version| v|v)? ?2(?: 0)?
lgpl-3 | (?:gnu )?lgpl(?: version| v|v)? ?3(?: 0)?
lgpl-2.1 | (?:gnu )?lgpl(?: version| v|v)? ?2 1
agpl-3 | (?:gnu )?agpl(?: version| v|v)? ?3(?: 0)?
apache-2 | apache(?: version| v)? ?2 0
mpl-2 | mpl(?: version| v|v)? ?2 0
bsd-2 | (?:bsd 2 clause|2 clause bsd)
bsd-3 | (?:bsd 3 clause|3 clause bsd)
epl-2 | epl(?: version| v|v)? ?2 0
"""

#: label | passage by which the text of the license is known
PASSAGES = """
mit | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
apache-2 | apache licen[sc]e version 2 0 january 2004(?: https? www apache org licen[sc]es)? terms and conditions for use reproduction and distribution
bsd | redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
bsd-3 | neither the names? of (?:[^ ]+ ){1,24}may be used to endorse or promote products derived from this software
isc | permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted
gpl-3 | the gnu general public licen[sc]e is a free copyleft licen[sc]e for software and other kinds of works
gpl-2 | the licen[sc]es for most software are designed to take away your freedom to share and change it by contrast the gnu general public licen[sc]e is intended to guarantee your freedom to share and change free software
lgpl-3 | this version of the gnu lesser general public licen[sc]e incorporates the terms and conditions of version 3 of the gnu general public licen[sc]e
lgpl-2.1 | this licen[sc]e the lesser general public licen[sc]e applies to some specially designated software packages
agpl-3 | the gnu affero general public licen[sc]e is a free copyleft licen[sc]e for software and other kinds of works
mpl-2 | means each individual or legal entity that creates contributes to the creation of or owns covered software
unlicense | this is free and unencumbered software released into the public domain
zlib | this software is provided as is without any express or implied warranty in no event will the authors be held liable for any damages arising from the use of this software
boost | permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this licen[sc]e
cc0 | the laws of most jurisdictions throughout the world automatically confer exclusive copyright and related rights
"""

#: form, priority, confidence, phrase around the name, the identifier or the address
FORMS = (
    ("identifier", 5, 1.0, "spdx licen[sc]e identifier {identifier}"),
    ("field", 4, 0.9, "licen[sc]e(?: id| name| type| is)? {identifier}"),
    ("address", 4, 0.95, "(?:https? )?(?:www )?{address}"),
    ("grant", 3, 0.9, "(?:licen[sc]ed|released|distributed|redistributed|available|provided|published|covered|shared|used) "
                      "under (?:an? |the )?(?:terms (?:and conditions )?of (?:an? |the )?)?{name}"),
    ("reference", 2, 0.8, "(?:see|read|subject to|according to|governed by|a copy of) (?:an? |the )?{name}"),
    ("name", 1, 0.7, "{name}"),
)

#: Any text that some rule matches holds one of these.
GATES = (b"licen", b"cc0", b"cc zero", b"cc by", b"creative", b"gnu ", b"all rights reserved", b"public domain", b"mozilla org",
         b"eclipse org", b"wtfpl", b"joinup", b"sil org", b"mit no attribution", b"opensource org", b"gpl", b"apache", b"mpl", b"epl",
         b" clause", b"hereby granted", b"redistribution and use", b"neither the name", b"covered software", b"provided as is",
         b"related rights")


@dataclass(frozen=True)
class Rule:
    """``keyword`` is a word that every match contains; the pattern runs only on texts that have it."""

    label: str
    form: str
    priority: int
    confidence: float
    keyword: bytes
    pattern: re.Pattern[bytes]


def _keyword(phrase: str) -> bytes:
    """The longest plain text that a pattern cannot match without."""
    plain = re.sub(r"licen\[sc\]e", "licen|", phrase)
    while (cut := re.sub(r"\([^()]*\)(?:\?|\{[^}]*\})?", "|", plain)) != plain:
        plain = cut
    return max(re.sub(r"\[[^\]]*\]\??|.\?", "|", plain).split("|"), key=len).strip().encode()


def build_rules() -> list[Rule]:
    rules = []

    def add(label: str, form: str, priority: int, confidence: float, text: str) -> None:
        rules.append(Rule(label, form, priority, confidence, _keyword(text),
                          re.compile(rb"(?<![^ ])" + text.encode() + rb"(?![^ ])")))

    for line in LICENSES.strip().splitlines():
        label, identifier, name, address = line.split(" | ")
        for form, priority, confidence, phrase in FORMS:
            add(label, form, priority, confidence, phrase.format(identifier=identifier, name=name, address=address))
    for line in SHORT_NAMES.strip().splitlines():
        label, name = line.split(" | ")
        for form, priority, confidence, phrase in FORMS:
            if "{name}" in phrase:
                add(label, f"short {form}", priority, confidence, phrase.format(name=name))
    for line in PASSAGES.strip().splitlines():
        label, passage = line.split(" | ")
        add(label, "text", 5, 1.0, passage)
    return rules
