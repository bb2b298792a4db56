"""Licences named or quoted in text, by ordered signature rules.

Rules are regular expressions over a text's words: lower-cased and joined by
single spaces, so line breaks, punctuation and markup between words do not
matter.  Each rule names keywords, and only rules of which one occurs in the
text are tried.  Rules have a priority: full licence text before a grant
("released under ..."), before a name beside the word licence, before a name
alone, which counts only where it can mean nothing else.  A find that lies inside the
interval of one with the same or a higher priority is dropped, so "apache
license version 2 0" is reported once and not as "apache license" too.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType)


class Rule(NamedTuple):
    label: str
    keywords: tuple[bytes, ...]
    priority: int
    pattern: str


# Phrases that always count, wherever their words stand next to each other.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Label, keywords of which any mention holds one, and the name as written in prose.
GNU = (b"gpl", b"general public license")
FDL = (b"free documentation", b"fdl ")
OFL = (b"open font license", b" ofl ")
EUPL = (b"european union public", b" eupl")
CC = (b" cc ", b"creative commons")
CC_KINDS = (
    ("by", "by", "attribution|namensnennung|paternité|atribución|reconocimiento"),
    ("by-sa", "by sa", "attribution share ?alike|namensnennung weitergabe unter gleichen bedingungen"
     "|(attribution|paternité) partage dans les mêmes conditions|(atribución|reconocimiento) compartir ?igual"),
    ("by-nc", "by nc", "attribution non ?commercial|namensnennung nicht ?kommerziell"
     "|(attribution|paternité) pas d utilisation commerciale|(atribución|reconocimiento) no ?comercial"),
    ("by-nd", "by nd", "attribution no ?deriv(ative)?s|namensnennung keine bearbeitung(en)?"
     "|(attribution|paternité) pas de modifications?|(atribución|reconocimiento) sin ?(obra ?)?derivadas?"),
    ("by-nc-sa", "by nc sa", "attribution non ?commercial share ?alike"
     "|namensnennung nicht ?kommerziell weitergabe unter gleichen bedingungen"
     "|(attribution|paternité) pas d utilisation commerciale partage dans les mêmes conditions"
     "|(atribución|reconocimiento) no ?comercial compartir ?igual"),
    ("by-nc-nd", "by nc nd", "attribution non ?commercial no ?deriv(ative)?s"
     "|namensnennung nicht ?kommerziell keine bearbeitung(en)?"
     "|(attribution|paternité) pas d utilisation commerciale pas de modifications?"
     "|(atribución|reconocimiento) no ?comercial sin ?(obra ?)?derivadas?"),
)
CC_NAMES = tuple(
    (f"cc-{kind}-{number}", CC,
     rf"(cc|creative commons) ({short}|{long}) (version )?{number.replace('.', ' ')}( international| unported)?")
    for kind, short, long in CC_KINDS for number in ("1.0", "2.0", "2.5", "3.0", "4.0"))
NAMES = (
    ("mit", (b" mit ", b" expat "), r"mit|expat"),
    ("apache-2.0", (b"apache",), r"apache( software)?( license)?( version| v)? ?2( 0)?|apache 2( 0)?"),
    ("apache-1.1", (b"apache",), r"apache( software)? license( version| v)? ?1 1"),
    ("gpl-3.0", GNU, r"(gnu )?(general public license|gpl)( gpl)?( version| v)? ?3( 0)?|gplv3"),
    ("gpl-2.0", GNU, r"(gnu )?(general public license|gpl)( gpl)?( version| v)? ?2( 0)?|gplv2"),
    ("gpl", GNU, r"gnu (general public license|gpl)|gnu gpl"),
    ("lgpl-3.0", GNU, r"(gnu )?(lesser general public license|lgpl)( version| v)? ?3( 0)?|lgplv3"),
    ("lgpl-2.1", GNU, r"(gnu )?(lesser general public license|lgpl)( version| v)? ?2 1|lgplv2 1"),
    ("lgpl-2.0", GNU, r"(gnu )?(library general public license|lgpl)( version| v)? ?2( 0)?"),
    ("agpl-3.0", GNU, r"(gnu )?(affero general public license|agpl)( version| v)? ?3( 0)?|agplv3"),
    ("bsd-2-clause", (b"bsd",), r"(simplified bsd|bsd 2 clause|2 clause bsd|two clause bsd|freebsd)"),
    ("bsd-3-clause", (b"bsd",), r"(new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd|three clause bsd)"),
    ("bsd", (b"bsd",), r"bsd( style)?"),
    ("mpl-2.0", (b"mozilla", b" mpl"), r"(mozilla public license|mpl)( version| v)? ?2( 0)?"),
    ("mpl-1.1", (b"mozilla", b" mpl"), r"(mozilla public license|mpl)( version| v)? ?1 1"),
    ("epl-2.0", (b"eclipse", b" epl"), r"(eclipse public license|epl)( version| v)? ?2( 0)?"),
    ("epl-1.0", (b"eclipse", b" epl"), r"(eclipse public license|epl)( version| v)? ?1( 0)?"),
    ("cddl", (b"cddl", b"common development"), r"common development and distribution license|cddl( 1 [01])?"),
    ("isc", (b" isc ",), r"isc"),
    ("zlib", (b"zlib",), r"zlib( libpng)?"),
    ("bsl-1.0", (b"boost",), r"boost software license( version)?( 1 0)?"),
    ("unlicense", (b"unlicense",), r"unlicense"),
    ("wtfpl", (b"wtfpl",), r"wtfpl"),
    ("cc0-1.0", (b" cc0 ", b"creative commons"), r"cc0( 1 0)?|creative commons zero"),
    ("lgpl", GNU, r"(gnu )?(lesser|library) general public license|(gnu )?lgpl"),
    ("agpl", GNU, r"(gnu )?affero general public license|(gnu )?agpl"),
    ("gpl-1.0", GNU, r"(gnu )?(general public license|gpl)( version| v)? ?1( 0)?|gplv1"),
    ("gfdl-1.3", FDL, r"(gnu )?(free documentation license|fdl|gfdl)( version| v)? ?1 3"),
    ("gfdl-1.2", FDL, r"(gnu )?(free documentation license|fdl|gfdl)( version| v)? ?1 2"),
    ("gfdl", FDL, r"(gnu )?free documentation license|gnu fdl|gfdl"),
    ("ofl-1.1", OFL, r"(sil )?(open font license|ofl)( version| v)? ?1 1"),
    ("ofl", OFL, r"(sil )?open font license|(sil )?ofl"),
    ("artistic-2.0", (b"artistic",), r"artistic license( version| v)? ?2( 0)?|artistic 2( 0)?"),
    ("artistic-1.0", (b"artistic",), r"artistic license( version| v)? ?1( 0)?|artistic 1( 0)?"),
    ("artistic", (b"artistic",), r"(perl|clarified) artistic( license)?"),
    ("apache-1.0", (b"apache",), r"apache( software)? license( version| v)? ?1( 0)?"),
    ("apache", (b"apache",), r"apache( software)?( license)?"),
    ("mit-0", (b" mit ",), r"mit 0|mit no attribution"),
    ("x11", (b" x11 ",), r"x11"),
    ("0bsd", (b"0bsd", b"zero clause bsd"), r"0bsd|zero clause bsd"),
    ("bsd-4-clause", (b"bsd",), r"original bsd|old bsd|bsd 4 clause|4 clause bsd|four clause bsd"),
    ("mpl", (b"mozilla", b" mpl"), r"mozilla public license|mpl"),
    ("epl", (b"eclipse", b" epl"), r"eclipse public license|epl"),
    ("edl-1.0", (b"eclipse",), r"eclipse distribution license( version| v)?( 1 0)?"),
    ("eupl-1.2", EUPL, r"(european union public licen[cs]e|eupl)( version| v)? ?1 2"),
    ("eupl", EUPL, r"european union public licen[cs]e|eupl"),
    ("cecill-b", (b"cecill",), r"cecill b"),
    ("cecill-c", (b"cecill",), r"cecill c"),
    ("cecill", (b"cecill",), r"cecill( version| v)?( 2( [01])?)?"),
    ("ms-pl", (b"microsoft public", b" ms pl "), r"microsoft public license|ms pl"),
    ("ms-rl", (b"microsoft reciprocal", b" ms rl "), r"microsoft reciprocal license|ms rl"),
    ("psf-2.0", (b"python", b" psf "),
     r"(python software foundation|psf)( license)?( version| v)?( 2( 0)?)?|python license"),
    ("zpl", (b"zope", b" zpl "), r"zope public license( version| v)?( 2 [01])?|zpl( 2 [01])?"),
    ("postgresql", (b"postgresql",), r"postgresql license"),
    ("php", (b"php license",), r"php license( version| v)?( 3 01?)?"),
    ("ruby", (b"ruby license", b"ruby s license"), r"ruby( s)? license"),
    ("openssl", (b"openssl",), r"openssl license"),
    ("ncsa", (b"ncsa",), r"(university of illinois )?ncsa( open source license)?"),
    ("sspl-1.0", (b"server side public", b" sspl"), r"server side public license( version| v)?( 1)?|sspl( 1 0)?"),
    ("busl-1.1", (b"business source", b" busl"), r"business source license( version| v)?( 1 1)?|busl( 1 1)?"),
    ("elastic-2.0", (b"elastic license",), r"elastic license( version| v)? ?(2( 0)?)?"),
    ("cpl-1.0", (b"common public license",), r"common public license( version| v)?( 1 0)?"),
    ("cpal-1.0", (b"common public attribution",), r"common public attribution license( version| v)?( 1 0)?"),
    ("ipl-1.0", (b"ibm public",), r"ibm public license( version| v)?( 1 0)?"),
    ("apsl", (b"apple public",), r"apple public source license( version| v)?( [12] [0-2])?"),
    ("afl", (b"academic free",), r"academic free license( version| v)?( [123] [01])?"),
    ("osl", (b"open software license",), r"open software license( version| v)?( [123] [01])?"),
    ("ecl-2.0", (b"educational community",), r"educational community license( version| v)?( 2 0)?"),
    ("upl-1.0", (b"universal permissive",), r"universal permissive license( version| v)?( 1 0)?"),
    ("lppl", (b"latex project", b" lppl"), r"latex project public license( version| v)?( 1 3c?)?|lppl( 1 3c?)?"),
    ("qpl", (b"q public",), r"q public license( version| v)?( 1 0)?"),
    ("mulan-psl", (b"mulan",), r"mulan (permissive software license|psl)( version| v)?( ?[12])?"),
    ("blue-oak", (b"blue oak",), r"blue oak model license( 1 0 0)?"),
    ("polyform", (b"polyform",),
     r"polyform (noncommercial|small business|shield|strict|perimeter)( license)?( 1 0 0)?"),
    ("openrail", (b"openrail", b"open rail"), r"(creativeml |bigscience |bigcode )?open ?rail( m)?( license)?"),
    ("llama", (b"llama",), r"llama ([23]( [0-9])? )?community license"),
    ("odbl", (b"open database", b"odbl"), r"open (data commons )?(open )?database license|odbl( 1 0)?"),
    ("odc-by", (b"open data commons", b" odc by "), r"open data commons attribution license|odc by( 1 0)?"),
    ("pddl", (b"public domain dedication", b" pddl"), r"public domain dedication and license|pddl( 1 0)?"),
    ("ogl-uk", (b"open government",), r"open government licen[cs]e( version| v)?( ?[123]( 0)?)?"),
    ("etalab", (b"licence ouverte", b"etalab"), r"licence ouverte( version| v)?( ?[12]( 0)?)?|etalab( [12] 0)?"),
    ("dl-de", (b"datenlizenz",), r"datenlizenz deutschland( namensnennung| zero)?( version)?( 2 0)?"),
    ("free-art", (b"free art license", b"art libre"), r"free art license( 1 3)?|licence art libre"),
    ("cc", CC, r"creative commons"),
    *CC_NAMES,
    *((f"cc-{kind}", CC, rf"(cc|creative commons) ({short}|{long})") for kind, short, long in CC_KINDS),
)
# How a text says that a licence holds; {} is the name.
# The last one is the name alone, where it says that it is a licence.
GRANTS = (
    (80, r"spdx license identifier ({})"),
    (60, r"(licensed|released|distributed|published|available|provided) under( the terms of)?( the| an?)? ({})"),
    (60, r"(subject to|governed by|covered by)( the terms of)?( the| an?)? ({})"),
    (50, r"(license|licence) ({})"),
    (40, r"({}) (license|licence|licensed)"),
    (30, r"(?=([^ ]+ ){{1,3}}licen[sc]e )({})"),
)
# Names that mean a licence wherever they stand.  Words such as mit, isc, bsd or (liquefied gas) gpl do not.
BARE = (
    ("gpl-3.0", GNU, r"gplv3|gpl (v3|v 3|3 0)|gnu gpl( version| v)? ?3( 0)?"),
    ("gpl-2.0", GNU, r"gplv2|gpl (v2|v 2|2 0)|gnu gpl( version| v)? ?2( 0)?"),
    ("gpl", GNU, r"gnu gpl"),
    ("lgpl-3.0", GNU, r"lgplv3|lgpl( version| v)? ?3( 0)?"),
    ("lgpl-2.1", GNU, r"lgplv2 1|lgpl( version| v)? ?2 1"),
    ("lgpl", GNU, r"(gnu )?lgpl"),
    ("agpl-3.0", GNU, r"agplv3|agpl( version| v)? ?3( 0)?"),
    ("agpl", GNU, r"(gnu )?agpl"),
    ("gfdl", FDL, r"gnu fdl|gfdl"),
    ("ofl", OFL, r"sil ofl( 1 1)?"),
    ("bsd-2-clause", (b"bsd",), r"bsd 2 clause|2 clause bsd|two clause bsd"),
    ("bsd-3-clause", (b"bsd",), r"bsd 3 clause|3 clause bsd|three clause bsd"),
    ("0bsd", (b"0bsd",), r"0bsd"),
    ("mpl-2.0", (b" mpl",), r"mpl( v)? ?2 0"),
    ("eupl", EUPL, r"eupl( v)?( ?1 [12])?"),
    ("cecill", (b"cecill",), r"cecill( [bc])?"),
    ("wtfpl", (b"wtfpl",), r"wtfpl"),
    ("odbl", (b"odbl",), r"odbl( 1 0)?"),
    ("cc0-1.0", (b" cc0 ", b"creative commons"), r"cc0( 1 0)?|creative commons zero"),
    *CC_NAMES,
    *((f"cc-{kind}", CC, rf"creative commons ({long})" if kind == "by" else rf"(cc|creative commons) ({short}|{long})")
      for kind, short, long in CC_KINDS),
)
# Sentences of the licence texts themselves, and of reserved rights.
CLAUSES = (
    ("mit", (b"permission",), r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("mit", (b"warranty",), r"the software is provided as is without warranty of any kind express or implied"),
    ("isc", (b"permission",), r"permission to use copy modify and or distribute this software for any purpose"),
    ("bsd", (b"redistribution",), r"redistributions? (of|in) (source code|binary form) must (retain|reproduce)"),
    ("bsd-3-clause", (b"endorse",), r"may be used to endorse or promote products derived from this software"),
    ("apache-2.0", (b"apache",), r"you may not use this file except in compliance with the license"),
    ("gpl", (b"redistribute",), r"you can redistribute it and or modify it under the terms of the gnu"),
    ("gpl", (b"warranty",), r"without even the implied warranty of merchantability or fitness for a particular"),
    ("mpl-2.0", (b"mozilla",), r"this source code form is subject to the terms of the mozilla public license"),
    ("unlicense", (b"unencumbered",), r"this is free and unencumbered software released into the public domain"),
    ("gpl-3.0", (b"foundation",),
     r"gnu general public license as published by the free software foundation (either )?version 3"),
    ("gpl-2.0", (b"foundation",),
     r"gnu general public license as published by the free software foundation (either )?version 2"),
    ("lgpl-3.0", (b"foundation",),
     r"lesser general public license as published by the free software foundation (either )?version 3"),
    ("lgpl-2.1", (b"foundation",),
     r"lesser general public license as published by the free software foundation (either )?version 2 1"),
    ("agpl-3.0", (b"foundation",),
     r"affero general public license as published by the free software foundation (either )?version 3"),
    ("gpl-3.0", (b"copyleft",), r"the gnu general public license is a free copyleft license for software"),
    ("agpl-3.0", (b"copyleft",), r"the gnu affero general public license is a free copyleft license for software"),
    ("gpl", (b"freedom",), r"designed to take away your freedom to share and change"),
    ("gfdl", (b"invariant",), r"with no invariant sections"),
    ("mit", (b"sublicense",),
     r"rights to use copy modify merge publish distribute sublicense and or sell copies of the software"),
    ("mit", (b"permission",),
     r"this permission notice shall be included in all copies or substantial portions of the software"),
    ("isc", (b"permission",),
     r"provided that the above copyright notice and this permission notice appear in all copies"),
    ("ncsa", (b"restriction",), r"to deal with the software without restriction"),
    ("json", (b" evil ",), r"the software shall be used for good not evil"),
    ("bsd-4-clause", (b"advertising",),
     r"all advertising materials mentioning features or use of this software must display"),
    ("bsd", (b"warranties",),
     r"this software is provided by the .{1,80} as is and any express or implied warranties"),
    ("apache-2.0", (b"basis",), r"software distributed under the license is distributed on an as is basis"),
    ("apache-2.0", (b"contributor",),
     r"each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free"),
    ("apache-1.1", (b"apache",), r"this product includes software developed by the apache software foundation"),
    ("openssl", (b"openssl",), r"this product includes software developed by the openssl project"),
    ("mpl-2.0", (b" mpl ",), r"if a copy of the mpl was not distributed with this file"),
    ("epl", (b"eclipse",), r"the accompanying program is provided under the terms of this eclipse public license"),
    ("zlib", (b"misrepresented",), r"the origin of this software must not be misrepresented"),
    ("zlib", (b"plainly marked",), r"altered source versions must be plainly marked as such"),
    ("bsl-1.0", (b"organization",),
     r"permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("unlicense", (b"compile",),
     r"anyone is free to copy modify publish use compile sell or distribute this software"),
    ("wtfpl", (b"fuck",), r"do what the fuck you want to"),
    ("beerware", (b"retain",), r"as long as you retain this notice you can do whatever you want with this stuff"),
    ("ijg", (b"jpeg",), r"this software is based in part on the work of the independent jpeg group"),
    ("postgresql", (b"agreement",), r"for any purpose without fee and without a written agreement is hereby granted"),
    ("ofl", (b"font",), r"with reserved font name|this font software is licensed under the sil open font license"),
    ("artistic", (b"artistic",), r"under( the terms of)?( the| an?)? artistic licen[sc]e"),
    ("artistic", (b"artistic",), r"copyright holder maintains some( semblance of)? artistic control"),
    ("perl-5", (b" perl ",), r"under the same terms as perl( 5| itself)?"),
    ("cc0-1.0", (b"waived",), r"waived all copyright and related or neighbou?ring rights"),
    ("cc", (b"credit",),
     r"you must give appropriate credit provide a link to the license and indicate if changes were made"),
    ("public-domain", (b"public domain",),
     r"(this|the) (work|text|image|book|software|file|photo) is in the public domain"),
    ("public-domain", (b"gemeinfrei",), r"(ist|sind) gemeinfrei"),
    ("public-domain", (b"domaine public",), r"(est|sont)( tomb(é|ée|és|ées))?( dans| du) (le )?domaine public"),
    ("public-domain", ("dominio público".encode(),), r"(es|son|está|están) (de|en el) dominio público"),
    ("reserved", (b"vorbehalten",), r"alle rechte vorbehalten"),
    ("reserved", (b"droits",), r"tous droits r(e|é)serv(e|é)s"),
    ("reserved", (b"derechos",), r"(todos los derechos reservados|reservados todos los derechos)"),
    ("reserved", (b"prohibited",),
     r"unauthori[sz]ed (copying|reproduction|distribution|use)( of .{1,40})? is( strictly)? prohibited"),
    ("reserved", (b"permission",),
     r"may not be (copied|reproduced|published|redistributed) without( the)?( prior| express)?( written)? permission"),
    ("public-domain", (b"public",), r"(released|placed|dedicated)( in)?( ?to)? the public domain"),
    ("reserved", (b"reserved",), r"all rights reserved"),
    ("reserved", (b"proprietary",), r"(proprietary and confidential|confidential and proprietary)"),
    ("reserved", (b"permission",), r"no part of this (publication|book|work|document) may be reproduced"),
)
CLAUSE_PRIORITY, BARE_PRIORITY = 100, 20
# How sure a find of each priority is, from full text down to a name alone.
CONFIDENCE = {100: 0.99, 80: 0.98, 60: 0.95, 50: 0.8, 40: 0.8, 30: 0.8, 20: 0.6}
PHRASE_CONFIDENCE = 0.7

RULES = (*(Rule(label, key, CLAUSE_PRIORITY, text) for label, key, text in CLAUSES),
         *(Rule(label, key, priority, grant.format(name)) for priority, grant in GRANTS
           for label, key, name in NAMES),
         *(Rule(label, key, BARE_PRIORITY, name) for label, key, name in BARE))
# No grant is written without one of these.
GRANT_WORDS = (b"licens", b"licenc", b" under ", b" subject to ", b" governed by ", b" covered by ")

# Digits, lower-case letters and bytes of non-ASCII characters stay; A-Z are lower-cased; the rest is white space.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
FIND = StructType([StructField("label", StringType()), StructField("first_word", IntegerType()),
                   StructField("n_words", IntegerType()), StructField("priority", IntegerType())])


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


@lru_cache(maxsize=4)
def _compiled(rules: tuple[Rule, ...]) -> tuple[frozenset[bytes], list[tuple[Rule, re.Pattern]]]:
    """All keywords, and the rules with their patterns."""
    return (frozenset(k for r in rules for k in r.keywords),
            [(r, re.compile(rf"(?<= )(?:{r.pattern})(?= )".encode())) for r in rules])


def detections(joined: bytes, rules: tuple[Rule, ...] = RULES) -> list[tuple[Rule, int, int]]:
    """Rules that fire in `` word word ... `` with their intervals, overlaps resolved."""
    keywords, patterns = _compiled(rules)
    present = {k for k in keywords if k in joined}
    if not present:
        return []
    granted = any(w in joined for w in GRANT_WORDS)
    found = [(r, *m.span()) for r, pattern in patterns
             if not present.isdisjoint(r.keywords) and (granted or r.priority in (CLAUSE_PRIORITY, BARE_PRIORITY))
             for m in pattern.finditer(joined)]
    return outermost(found)


def outermost(found: list[tuple[Rule, int, int]]) -> list[tuple[Rule, int, int]]:
    """Finds that lie in no other of the same or a higher priority, by start; of equal ones the first label.

    From left to right, a find lies in an earlier one if that reaches as far, so
    one furthest end per priority is all that has to be remembered.
    """
    found.sort(key=lambda f: (f[1], -f[2], -f[0].priority, f[0].label))
    reached: dict[int, int] = {}
    kept = []
    for rule, start, end in found:
        if all(far < end for priority, far in reached.items() if priority >= rule.priority):
            kept.append((rule, start, end))
        reached[rule.priority] = max(end, reached.get(rule.priority, 0))
    return sorted(kept, key=lambda f: f[1:])


def word_numbers(joined: bytes, places: Iterable[int]) -> list[int]:
    """How many words start before each of ``places``, which ascend."""
    out, at, words = [], 0, 0
    for place in places:
        words += joined.count(b" ", at, place)
        at = place
        out.append(words)
    return out


def phrase_starts(joined: bytes, phrases: Sequence[str]) -> dict[str, list[int]]:
    """The word positions at which each phrase stands."""
    out = {}
    for phrase in phrases:
        wanted, at, places = f" {phrase} ".encode(), -1, []
        while (at := joined.find(wanted, at + 1)) >= 0:
            places.append(at)
        out[phrase] = word_numbers(joined, places)
    return out


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  phrases: dict[str, str] = PHRASES, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per row of ``docs`` with its licences.

    ``n_words``; ``n_phrases`` (places where a phrase stands), ``first_word``
    and ``last_word`` (their smallest and largest start, counted from 0, or
    null), ``phrase_labels``; ``finds`` (label, first_word, n_words, priority)
    from the rules after suppression; and ``score``, the chance that at least
    one find is real.  Labels are sorted and distinct.  A null or empty text
    has no words, no labels and score 0.
    """
    fields = [docs.schema[id_col], StructField("n_words", LongType()), StructField("n_phrases", LongType()),
              StructField("first_word", LongType()), StructField("last_word", LongType()),
              StructField("phrase_labels", ArrayType(StringType())), StructField("finds", ArrayType(FIND)),
              StructField("score", DoubleType())]
    schema = StructType(fields)

    def scan(text):
        words = words_of(text or b"")
        joined = b" " + b" ".join(words) + b" "
        places = phrase_starts(joined, list(phrases))
        starts = [s for p in places.values() for s in p]
        labels = sorted({phrases[p] for p, s in places.items() if s})
        detected = detections(joined, rules)
        finds = [{"label": r.label, "first_word": n - 1, "n_words": joined.count(b" ", a, z) + 1, "priority": r.priority}
                 for (r, a, z), n in zip(detected, word_numbers(joined, [a for _, a, _ in detected]))]
        doubt = (1 - PHRASE_CONFIDENCE) ** len(labels)
        for priority in {(f["label"], f["priority"]) for f in finds}:
            doubt *= 1 - CONFIDENCE[priority[1]]
        return (len(words), len(starts), min(starts, default=None), max(starts, default=None), labels, finds,
                1 - doubt)

    def run(batches):
        kinds = to_arrow_schema(StructType(fields[1:]))
        for batch in batches:
            rows = [scan(t) for t in batch.column(1).to_pylist()]
            columns = zip(*rows) if rows else [[]] * len(kinds)
            yield pa.record_batch([batch.column(0), *(pa.array(list(c), f.type) for c, f in zip(columns, kinds))],
                                  schema.names)

    return docs.select(id_col, F.col(text_col).cast("binary")).mapInArrow(run, schema)
