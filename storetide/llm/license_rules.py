"""Licence detection rules, in descending order of priority.

Each pattern is a regular expression over lowercase words separated by single spaces, so "GPL-2.0" becomes "gpl 2 0".
Angle brackets mark the keyword (or alternative keywords) that every match must contain. ``{v}`` expands to an
optional "v" or "version". Except in the base phrases, "license" also matches its British spelling.
"""

import re
from typing import NamedTuple

# Upper bound on the number of words that a pattern can match.
MAX_MATCH_WORDS = 48

# SPDX identifiers and URLs that identify a specific licence.
_SPDX_TAG_RULES = """
0bsd                 <spdx> license identifier 0bsd
agpl-3.0             <spdx> license identifier agpl 3 0( only| or later)?
apache-2.0           <spdx> license identifier apache 2 0
artistic-2.0         <spdx> license identifier artistic 2 0
bsd-2-clause         <spdx> license identifier bsd 2 clause
bsd-3-clause         <spdx> license identifier bsd 3 clause
bsd-4-clause         <spdx> license identifier bsd 4 clause
bsl-1.0              <spdx> license identifier bsl 1 0
busl-1.1             <spdx> license identifier busl 1 1
cc0-1.0              <spdx> license identifier cc0 1 0
epl-1.0              <spdx> license identifier epl 1 0
epl-2.0              <spdx> license identifier epl 2 0
gpl-2.0              <spdx> license identifier gpl 2 0( only| or later)?
gpl-3.0              <spdx> license identifier gpl 3 0( only| or later)?
isc                  <spdx> license identifier isc
lgpl-2.1             <spdx> license identifier lgpl 2 1( only| or later)?
lgpl-3.0             <spdx> license identifier lgpl 3 0( only| or later)?
mit                  <spdx> license identifier mit
mit-0                <spdx> license identifier mit 0
mpl-2.0              <spdx> license identifier mpl 2 0
unlicense            <spdx> license identifier unlicense
zlib                 <spdx> license identifier zlib
agpl-3.0             <gnu> org licenses agpl( 3 0)?
apache-1.1           <apache> org licenses license 1 1
apache-2.0           <apache> org licenses license 2 0
bsd-2-clause         <opensource> org licenses? bsd 2 clause
bsd-3-clause         <opensource> org licenses? bsd 3 clause
bsl-1.0              <boost> org license 1 0 txt
cc-by                <creativecommons> org licenses by [1-4] [05]
cc-by-nc             <creativecommons> org licenses by nc [1-4] [05]
cc-by-nc-nd          <creativecommons> org licenses by nc nd [1-4] [05]
cc-by-nc-sa          <creativecommons> org licenses by nc sa [1-4] [05]
cc-by-nd             <creativecommons> org licenses by nd [1-4] [05]
cc-by-sa             <creativecommons> org licenses by sa [1-4] [05]
cc0-1.0              <creativecommons> org publicdomain zero 1 0
epl-1.0              eclipse org legal <epl> v10
epl-2.0              eclipse org legal <epl> (2 0|v20)
gfdl                 <gnu> org (licenses|copyleft) fdl( 1 [123])?
gpl-2.0              <gnu> org licenses (old licenses )?gpl 2 0
gpl-3.0              <gnu> org licenses gpl 3 0
isc                  <opensource> org licenses? isc
lgpl-2.1             <gnu> org licenses (old licenses )?lgpl 2 1
lgpl-3.0             <gnu> org licenses lgpl 3 0
mit                  <opensource> org licenses? mit( license)?
mpl-2.0              <mozilla> org (en us )?mpl 2 0
odbl-1.0             <opendatacommons> org licenses odbl
odc-by-1.0           <opendatacommons> org licenses by
ofl-1.1              scripts sil org <ofl>
ogl-uk               <nationalarchives> gov uk doc open government license
pddl-1.0             <opendatacommons> org licenses pddl
public-domain        <creativecommons> org publicdomain mark 1 0
unlicense            <unlicense> org
wtfpl                <wtfpl> net
"""

# Excerpts from licence texts and their standard notices.
_LICENSE_TEXT_RULES = """
0bsd                 distribute this software for any purpose with or without fee is <hereby> granted the software
agpl-3.0             <affero> general public license as published by the free software foundation (either )?version 3
apache-1.1           this product includes software developed by the <apache> software foundation
apache-2.0           licensed to the <apache> software foundation asf under one or more contributor license agreements
apache-2.0           licensed under the <apache> license version 2 0
artistic-1.0         the copyright holder maintains some <semblance> of artistic control
beerware             and you think this stuff is worth it you can buy me a <beer> in return
bsd                  <redistribution> and use in source and binary forms with or without modification are permitted
bsd-3-clause         be used to <endorse> or promote products derived from this software without specific prior
bsd-4-clause         all advertising materials <mentioning> features or use of this software must display
bsl-1.0              is <hereby> granted free of charge to any person or organization obtaining a copy of the software
cc0-1.0              has <waived> all copyright and related or neighbou?ring rights
cddl                 subject to the terms of the common development and distribution <license>
commons-clause       the <license> does not grant to you the right to sell the software
epl                  the <accompanying> program is provided under the terms of this eclipse public license
fsf-all-permissive   copying and distribution of this file with or without <modification> are permitted in any medium
fsf-unlimited        gives <unlimited> permission to copy (and or )?distribute (it|and modify it)
gfdl                 distribute and or modify this document under the terms of the <gnu> free documentation license
gpl-1.0              <gnu> general public license as published by the free software foundation (either )?version 1
gpl-2.0              <gnu> general public license as published by the free software foundation (either )?version 2
gpl-3.0              <gnu> general public license as published by the free software foundation (either )?version 3
hpnd                 this software and its documentation for any purpose (and )?without fee is <hereby> granted
isc                  distribute this software for any purpose with or without fee is <hereby> granted provided that
json                 the software shall be used for good not <evil>
lgpl-2.0             <gnu> library general public license as published by the free software foundation either version 2
lgpl-2.1             <gnu> lesser general public license as published by the free software foundation either version 2 1
lgpl-3.0             <gnu> lesser general public license as published by the free software foundation either version 3
lppl                 distributed and or modified under the conditions of the <latex> project public license
mit                  permission is <hereby> granted free of charge to any person obtaining a copy of this software
mpl-1.1              the contents of this file are subject to the <mozilla> public license version 1 1
mpl-2.0              this source code form is subject to the terms of the <mozilla> public license v 2 0
ncsa                 to deal with the software without <restriction> including without limitation the rights
ofl-1.1              is <hereby> granted free of charge to any person obtaining a copy of the font software
openssl              this product includes software developed by the <openssl> project
perl                 redistribute it and or modify it under the same terms as <perl> itself
postgresql           for any purpose without fee and without a written agreement is <hereby> granted
proprietary          no part of this (book|document|publication|work) may be <reproduced>
proprietary          <unauthorized|unauthorised> (copying|reproduction) of this (file|work)( via any medium)? is
unlicense            this is free and <unencumbered> software released into the public domain
zlib                 the origin of this software must not be <misrepresented> you must not claim that you wrote
"""

# Unambiguous licence names, most of which include a version.
_LICENSE_NAME_RULES = """
afl-2.1              academic free <license> {v}2 1
afl-3.0              academic free <license> {v}3 0
agpl-3.0             (gnu )?<affero> (gnu )?(general public license|gpl) {v}3( 0)?
agpl-3.0             <agpl> {v}3( 0)?
agpl-3.0             <agplv3|agpl3>
apache-1.0           <apache> (software )?license {v}1 0
apache-1.1           <apache> (software )?license {v}1 1
apache-2.0           <apache> (software )?license {v}2( 0)?
apache-2.0           <apache> {v}2( 0)? licensed?
apache-2.0           license <apache> 2 0
apsl-2.0             apple public source <license> {v}2( 0)?
artistic-1.0         artistic <license> {v}1 0
artistic-2.0         artistic <license> {v}2 0
blueoak-1.0.0        blue oak model <license>
bsd-2-clause         (2 clause|two clause|simplified) <bsd>( license)?
bsd-2-clause         <bsd> 2 clause( license)?
bsd-3-clause         (3 clause|three clause|new|modified|revised) <bsd> license
bsd-3-clause         <bsd> 3 clause( license)?
bsd-4-clause         (4 clause|four clause|original) <bsd> license
bsl-1.0              boost software <license>( {v}1 0)?
busl-1.1             business source <license>( {v}1 1)?
cc-by-2.0            <cc> by 2 0
cc-by-2.5            <cc> by 2 5
cc-by-3.0            <cc> by 3 0
cc-by-3.0            creative <commons> attribution 3 0
cc-by-4.0            <cc> by 4 0
cc-by-4.0            creative <commons> attribution 4 0
cc-by-nc             <cc> by nc
cc-by-nc             creative <commons> attribution non ?commercial
cc-by-nc             <namensnennung> nicht ?kommerziell
cc-by-nc             attribution pas d[ ’]utilisation <commerciale>
cc-by-nc             <reconocimiento|atribución> no ?comercial
cc-by-nc-3.0         <cc> by nc 3 0
cc-by-nc-4.0         <cc> by nc 4 0
cc-by-nc-nd          <cc> by nc nd
cc-by-nc-nd          creative <commons> attribution non ?commercial no ?(derivatives|derivs|derivative works)
cc-by-nc-nd          <namensnennung> nicht ?kommerziell keine bearbeitung(en)?
cc-by-nc-nd-3.0      <cc> by nc nd 3 0
cc-by-nc-nd-4.0      <cc> by nc nd 4 0
cc-by-nc-sa          <cc> by nc sa
cc-by-nc-sa          creative <commons> attribution non ?commercial share ?alike
cc-by-nc-sa          <namensnennung> nicht ?kommerziell weitergabe unter gleichen bedingungen
cc-by-nc-sa-3.0      <cc> by nc sa 3 0
cc-by-nc-sa-4.0      <cc> by nc sa 4 0
cc-by-nd             <cc> by nd
cc-by-nd             creative <commons> attribution no ?(derivatives|derivs|derivative works)
cc-by-nd             <namensnennung> keine bearbeitung(en)?
cc-by-nd             <attribution> pas de modification
cc-by-nd-4.0         <cc> by nd 4 0
cc-by-sa             <cc> by sa
cc-by-sa             creative <commons> attribution share ?alike
cc-by-sa             <namensnennung> weitergabe unter gleichen bedingungen
cc-by-sa             <attribution> partage dans les mêmes conditions
cc-by-sa             <reconocimiento|atribución> compartir ?igual
cc-by-sa-2.0         <cc> by sa 2 0
cc-by-sa-3.0         <cc> by sa 3 0
cc-by-sa-4.0         <cc> by sa 4 0
cc0-1.0              <cc0>( 1 0)?( universal)?
cc0-1.0              creative <commons> zero
cddl-1.0             <cddl> {v}1 0
cddl-1.1             <cddl> {v}1 1
cdla-permissive      community data <license> agreement permissive
cdla-sharing         community data <license> agreement sharing
cecill-2.1           <cecill> (license )?{v}2 1
cecill-b             <cecill> b
cecill-c             <cecill> c
cpl-1.0              common public <license> {v}1 0
dl-de-by-2.0         <datenlizenz> deutschland namensnennung {v}2 0
ecl-2.0              educational community <license> {v}2 0
elastic-2.0          elastic <license> {v}2( 0)?
epl-1.0              eclipse public <license> {v}1 0
epl-2.0              eclipse public <license> {v}2 0
etalab-2.0           license <ouverte> (open license )?{v}2 0
eupl-1.1             <eupl> {v}1 1
eupl-1.2             <eupl> {v}1 2
gfdl-1.2             <gnu> free documentation license {v}1 2
gfdl-1.3             <gnu> free documentation license {v}1 3
gpl-1.0              <gnu> general public license (gpl )?{v}1( 0)?
gpl-2.0              <gnu> general public license (gpl )?{v}2( 0)?
gpl-2.0              version 2 of the <gnu> general public license
gpl-2.0              (gnu )?<gpl> {v}2( 0)?
gpl-2.0              <gplv2|gpl2>
gpl-3.0              <gnu> general public license (gpl )?{v}3( 0)?
gpl-3.0              version 3 of the <gnu> general public license
gpl-3.0              (gnu )?<gpl> {v}3( 0)?
gpl-3.0              <gplv3|gpl3>
isc                  <isc> licensed?
lgpl-2.0             <gnu> library general public license {v}2( 0)?
lgpl-2.1             (gnu )?lesser (gnu )?general public <license> (lgpl )?{v}2 1
lgpl-2.1             (gnu )?<lgpl> {v}2 1
lgpl-2.1             <lgplv2> 1
lgpl-3.0             (gnu )?lesser (gnu )?general public <license> (lgpl )?{v}3( 0)?
lgpl-3.0             (gnu )?<lgpl> {v}3( 0)?
lgpl-3.0             <lgplv3|lgpl3>
mit                  <expat|x11> license
mit-0                mit no <attribution>( license)?
mpl-1.1              <mozilla> public license {v}1 1
mpl-2.0              <mozilla> public license {v}2( 0)?
mpl-2.0              <mpl> {v}2 0
ms-pl                microsoft public <license>
ms-rl                microsoft reciprocal <license>
mulanpsl-2.0         <mulan> (psl|permissive software license) {v}2
ncsa                 (university of illinois )?<ncsa> open source license
odbl-1.0             open database <license>( odbl)?
odc-by-1.0           open data <commons> attribution license
ofl-1.1              open font <license> {v}1 1
ogl-uk               open government <license> {v}[123] 0
osl-3.0              open software <license> {v}3 0
pddl-1.0             public domain <dedication> and license
polyform             <polyform> (noncommercial|shield|small business|strict) license
postgresql           <postgresql> license
psf-2.0              python software foundation <license>( {v}2)?
sspl-1.0             server side public <license>
unicode              <unicode> (inc )?license (agreement|v3)
upl-1.0              universal <permissive> license
w3c                  <w3c> software (and document )?(notice and )?license
zlib                 <zlib> (libpng )?license
zpl-2.1              <zope> public license (zpl )?{v}2 1
"""

# Names of the four most common licence families, reported separately even when a higher-priority rule covers them.
_BASE_PHRASE_RULES = """
gpl                  gnu general public <license>
apache               apache <license>
cc-by                <cc> by
mit                  mit <license>
"""

# Mentions of a licence family without a version.
_MENTION_RULES = """
agpl                 (gnu )?<affero> (gnu )?(general public license|gpl)
agpl                 <agpl>
apache               <apache> (software )?licensed?
bsd                  <bsd> (style |like )?licensed?
cc-by                creative <commons> (attribution|namensnennung)
cddl                 common development and distribution <license>
epl                  eclipse public <license>
eupl                 european union public <license>
gfdl                 <gnu> (free documentation license|fdl)
gpl                  <gnu> (general )?public license
gpl                  (gnu )?<gpl>
gpl                  license publique générale <gnu>
gpl                  licencia pública general (de )?<gnu>
lgpl                 (gnu )?(lesser|library) (gnu )?general public <license>
lgpl                 (gnu )?<lgpl>
mit                  mit (style )?<license|licensed>
mit                  <license|licencia> mit
mpl                  <mozilla> public license
ofl                  (sil )?open font <license>
openrail             <openrail>( m)?
unlicense            the <unlicense>
wtfpl                <wtfpl>
"""

# Rights statements that do not name a licence.
_HINT_RULES = """
all-rights-reserved  all rights <reserved>
all-rights-reserved  alle rechte <vorbehalten>
all-rights-reserved  tous droits <réservés>
all-rights-reserved  todos los derechos <reservados>
copyright-notice     <copyright> (c |© ?)?(19|20)[0-9]{2}
creative-commons     creative <commons>
no-ai-training       (may|must) not be used (to train|for training) <ai>
no-redistribution    (do|may) not <redistribute>
non-commercial       for non <commercial> (use|purposes) only
public-domain        (released|placed|dedicated) (in|into|to) the public <domain>
public-domain        <gemeinfrei>
"""

# (rule table, priority, confidence that a match states the document's actual licence terms)
_RULE_TIERS = (
    (_SPDX_TAG_RULES, 4, 1.0),
    (_LICENSE_TEXT_RULES, 3, 0.95),
    (_LICENSE_NAME_RULES, 2, 0.85),
    (_BASE_PHRASE_RULES, 1, 0.6),
    (_MENTION_RULES, 1, 0.6),
    (_HINT_RULES, 0, 0.3),
)

_KEYWORD_PATTERN = re.compile(r"<([^>]+)>")


class Rule(NamedTuple):
    """A licence detection rule. Its ``pattern`` is evaluated only on texts that contain one of its ``keywords``."""

    label: str
    pattern: str
    keywords: tuple[str, ...]
    priority: int
    confidence: float
    base: bool = False


def _parse_rule(line: str, priority: int, confidence: float, is_base: bool) -> Rule:
    label, raw_pattern = line.split(maxsplit=1)
    keywords = _KEYWORD_PATTERN.search(raw_pattern)[1].split("|")
    pattern = (
        _KEYWORD_PATTERN.sub(r"(\1)", raw_pattern)
        .replace("{v}", "(v ?|ver |version )?")
        .replace("(", "(?:")
    )
    if not is_base:
        keywords += [
            keyword.replace("license", "licence")
            for keyword in keywords
            if "license" in keyword
        ]
        pattern = pattern.replace("license", "licen[sc]e")
    return Rule(label, pattern, tuple(keywords), priority, confidence, is_base)


RULES = tuple(
    _parse_rule(line, priority, confidence, table is _BASE_PHRASE_RULES)
    for table, priority, confidence in _RULE_TIERS
    for line in table.strip().splitlines()
)
