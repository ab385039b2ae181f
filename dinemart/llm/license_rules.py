"""Ordered rules for licence detection. Labels are lowercase SPDX identifiers where one exists.

Patterns are regular expressions matched against whole words in normalized text (lowercased and
separated by single spaces), so "GPL-2.0" becomes ``gpl 2 0``. ``~`` is a wildcard for up to twelve words.
A rule is only evaluated on texts containing one of its keywords, so every match must contain a keyword.
"""

from collections.abc import Iterator
from enum import IntEnum
from typing import NamedTuple


class Priority(IntEnum):
    """Specificity of a match. When two matches overlap, the higher priority takes precedence."""

    HINT = 1
    FAMILY = 2
    NAME = 3
    WORDING = 4


class Rule(NamedTuple):
    """A licence detection rule. Matches of a ``base`` rule are never suppressed by overlapping matches."""

    label: str
    keywords: list[str]
    pattern: str
    priority: Priority
    base: bool = False


# Line format: label, comma-separated keywords, pattern.
_BASE_RULES = """
cc-by     cc        cc by
gpl       general   general public license
reserved  reserved  all rights reserved
"""

# Phrases quoted from the licence texts.
_WORDING_RULES = """
mit           hereby           permission is hereby granted free of charge to any person obtaining a copy of this
mit           substantial      this permission notice shall be included in all copies or substantial portions
bsl-1.0       organization     free of charge to any person or organization obtaining a copy of the software
ofl-1.1       font             to any person obtaining a copy of the font software
ncsa          deal             to deal with the software without restriction
unicode       unicode          to any person obtaining a copy of the unicode data files
x11           consortium       the name of the x consortium shall not be used in advertising
isc           fee              for any purpose with or without fee is hereby granted provided that
0bsd          fee              for any purpose with or without fee is hereby granted the software is provided
hpnd          fee              documentation for any purpose and without fee is hereby granted
bsd           redistribution   redistribution and use in source and binary forms
bsd-2-clause  materials        materials provided with the distribution this software is provided
bsd-3-clause  endorse          neither the name of ~ may be used to endorse or promote products
bsd-4-clause  advertising      all advertising materials mentioning features or use of this software
zlib          misrepresented   the origin of this software must not be misrepresented
unlicense     unencumbered     this is free and unencumbered software released into the public domain
beerware      beer             you can buy me a beer in return
json          evil             the software shall be used for good not evil
blessing      blessing         in place of a legal notice here is a blessing
postgresql    agreement        without fee and without a written agreement is hereby granted
fsfap         royalty          are permitted in any medium without royalty provided the copyright notice
fsful         unlimited        gives unlimited permission to copy (?:and or )?distribute
fair          instrument       usage of the works is permitted provided that this instrument is retained
apache-2.0    apache           apache license version 2 0 the license you may not use this file except
mpl-2.0       mozilla          this source code form is subject to the terms of the mozilla public license v 2 0
cc0-1.0       waived           waived all copyright and related or neighbou?ring rights
cc-pdm-1.0    restrictions     identified as being free of known restrictions under copyright law
apache-2.0    contributor      licensed to the apache software foundation (?:asf )?under one or more contributor
apache-1.1    apache           the names? apache ~ must not be used to endorse or promote products
mpl-1.1       mozilla          contents of this file are subject to the mozilla public license version 1 1
mpl-2.0-no-copyleft-exception  secondary   this source code form is incompatible with secondary licenses
epl-1.0       eclipse          made available under the terms of the eclipse public license v1 0 which accompanies
epl-2.0       eclipse          made available under the terms of the eclipse public license (?:v )?2 0 which is
cddl          cddl             include this cddl header (?:notice )?in each file
gfdl          invariant        with no invariant sections (?:with )?no front cover texts
artistic      semblance        maintains some semblance of artistic control over the development of the package
openssl       openssl          includes software developed by the openssl project for use in the openssl toolkit
ssleay        cryptographic    this product includes cryptographic software written by
bsd-4-clause-uc  berkeley      includes software developed by the university of california berkeley
bsd-3-clause-clear  patent     no express or implied licenses to any party s patent rights are granted
bsd-3-clause-no-nuclear-license  nuclear   licensed or intended for use in the ~ of any nuclear facility
sleepycat     accompanied      must be accompanied by information on how to obtain complete source code
ijg           jpeg             based in part on the work of the independent jpeg group
libpng        png              the png reference library is supplied as is
libtiff       silicon          silicon graphics may not be used in any advertising or publicity
ftl           freetype         this file is part of the freetype project and may only be used
tcl           royalty          no written agreement license or royalty fee is required for any of the authorized uses
rsa-md        rsa              identified as the rsa data security inc md[245] message digest algorithm
sunpro        freely           distribute this software is freely granted provided that this notice is preserved
info-zip      zip              info zip is defined as the following set of individuals
miros         accompanying     provided that these terms and disclaimer ~ reproduced in an accompanying document
php-3.01      php              this product includes php software freely available from
psf-2.0       psf              psf hereby grants licensee a non ?exclusive royalty free world ?wide license
lppl          lppl             this work has the lppl maintenance status
busl-1.1      licensor         the licensor hereby grants you the right to ~ make non production use
elastic-2.0   hosted           may not provide the software to third parties as a hosted or managed service
commons-clause  sell           the license does not grant to you the right to sell the software
blueoak-1.0.0 everyone         this license gives everyone as much permission to work with this software as possible
us-government-work  government a work of the (?:u s|united states) government and is not subject to copyright
nist-pd       nist             works of nist employees are not subject to copyright protection
ietf-trust    ietf             subject to bcp 78 and the ietf trust s legal provisions
verbatim      verbatim         verbatim copying and distribution of this entire article (?:is|are) permitted
linux-man-pages-copyleft  verbatim   permission is granted to make and distribute verbatim copies of this manual
proprietary   unpublished      this is unpublished proprietary source code of
proprietary   sold             (?:software|product|application) is licensed (?:to you )?(?:and )?not sold
proprietary   unauthorized     unauthorized (?:copying|reproduction|distribution) of this ~ is (?:strictly )?prohibited
proprietary   reproduced       no part of this (?:publication|book|work|document|website) may be reproduced
"""

_NAME_RULES = """
mit             mit           mit licen[cs]ed?
mit             mit           (?:licen[cs]e|licenses|license identifier|under the|(?:licen[cs]ed|released) under) mit
mit             expat         expat licen[cs]e
mit             lizenz        unter der mit lizenz
mit             licencia      licencia mit
mit-0           mit           mit no attribution(?: licen[cs]e)?|mit 0 licen[cs]e|license identifier mit 0
x11             x11           x11 licen[cs]e
isc             isc           isc licen[cs]ed?|(?:licen[cs]es?|license identifier|under the) isc
0bsd            0bsd          0bsd
0bsd            bsd           bsd zero clause|zero clause bsd
bsd-1-clause    bsd           bsd 1 clause|(?:1|one) clause bsd
bsd-2-clause    bsd           bsd 2 clause|(?:2|two) clause bsd|simplified bsd
bsd-2-clause    freebsd       freebsd licen[cs]e
bsd-2-clause-patent  bsd      bsd 2 clause (?:plus )?patent
bsd-3-clause    bsd           bsd 3 clause|(?:3|three) clause bsd|(?:new|modified|revised) bsd licen[cs]e
bsd-3-clause-clear   bsd      bsd 3 clause clear|clear bsd licen[cs]e
bsd-4-clause    bsd           bsd 4 clause|(?:4|four) clause bsd|(?:original|old) bsd licen[cs]e
zlib            zlib          zlib (?:libpng )?licen[cs]e|license identifier zlib
libpng          libpng        libpng licen[cs]e
unlicense       unlicense     (?:the|license identifier) unlicense|unlicense org
wtfpl           wtfpl         wtfpl
wtfpl           public        do what the [a-z]+ you want to public license
beerware        beerware      beerware
beerware        ware          beer ware licen[cs]e
bsl-1.0         boost         boost software licen[cs]e(?: version 1 0)?
bsl-1.0         bsl           bsl 1 0
busl-1.1        busl          busl 1 1
busl-1.1        business      business source licen[cs]e(?: 1 1)?
sspl-1.0        sspl          sspl(?: v?1(?: 0)?)?
sspl-1.0        server        server side public licen[cs]e
elastic-2.0     elastic       elastic licen[cs]e (?:v|version )?2(?: 0)?|license identifier elastic 2 0
commons-clause  commons       commons clause licen[cs]e condition
polyform-noncommercial   polyform   polyform non ?commercial
polyform-small-business  polyform   polyform small business
polyform-shield          polyform   polyform shield
polyform-strict          polyform   polyform strict
psf-2.0         python        python software foundation licen[cs]e
psf-2.0         psf           psf (?:2 0|licen[cs]e)
php-3.01        php           php licen[cs]e (?:v|version )?3 01|version 3 01 of the php license
ruby            ruby          ruby licen[cs]e|under the same terms as ruby
perl            perl          under the same terms as (?:the )?perl
postgresql      postgresql    postgresql licen[cs]e
openssl         openssl       openssl licen[cs]e
oldap-2.8       openldap      openldap public licen[cs]e
curl            curl          curl licen[cs]e
vim             vim           vim licen[cs]e
icu             icu           icu licen[cs]e
unicode         unicode       unicode (?:inc )?licen[cs]e
w3c             w3c           w3c (?:software|document) (?:and document )?(?:notice and )?licen[cs]e
ncsa            ncsa          ncsa open source licen[cs]e
ftl             freetype      freetype (?:project )?licen[cs]e
ijg             jpeg          independent jpeg group licen[cs]e
imagemagick     imagemagick   imagemagick licen[cs]e
sleepycat       sleepycat     sleepycat (?:public )?licen[cs]e
ms-pl           microsoft     microsoft public licen[cs]e
ms-rl           microsoft     microsoft reciprocal licen[cs]e
upl-1.0         permissive    universal permissive licen[cs]e
blueoak-1.0.0   oak           blue oak model licen[cs]e
mulanpsl-2.0    mulan         mulan (?:psl|permissive software licen[cs]e) (?:v|version )?2
nasa-1.3        nasa          nasa open source agreement
cpl-1.0         common        common public licen[cs]e
cpal-1.0        attribution   common public attribution licen[cs]e
ipl-1.0         ibm           ibm public licen[cs]e
qpl-1.0         q             q public licen[cs]e
spl-1.0         sun           sun public licen[cs]e
npl-1.1         netscape      netscape public licen[cs]e
rpl-1.5         reciprocal    reciprocal public licen[cs]e
efl-2.0         eiffel        eiffel forum licen[cs]e
hippocratic     hippocratic   hippocratic licen[cs]e
cecill-b        cecill        cecill b
cecill-c        cecill        cecill c
cern-ohl        cern          cern (?:ohl|open hardware licen[cs]e)
ubuntu-font-1.0 ubuntu        ubuntu font licen[cs]e
ipa             ipa           ipa font licen[cs]e
cc0-1.0         cc0           cc0(?: 1 0)?(?: universal)?
cc0-1.0         zero          (?:creative commons|cc|publicdomain) zero(?: 1 0)?
cc-pdm-1.0      mark          public ?domain mark(?: 1 0)?
odbl-1.0        odbl          odbl(?: v?1 0)?
odbl-1.0        database      open database licen[cs]e
odc-by-1.0      odc,commons   odc by|open data commons attribution licen[cs]e
pddl-1.0        dedication    public domain dedication and licen[cs]e
cdla-permissive permissive    (?:cdla|community data license agreement) permissive
cdla-sharing    sharing       (?:cdla|community data license agreement) sharing
c-uda-1.0       computational computational use of data agreement
ogl-canada-2.0  canada        open government licen[cs]e canada
etalab-2.0      ouverte       licence ouverte
dl-de-by-2.0    datenlizenz   datenlizenz deutschland namensnennung
dl-de-zero-2.0  datenlizenz   datenlizenz deutschland zero
nlod            norwegian     norwegian licen[cs]e for open government data
lal             art           free art licen[cs]e|licence art libre
opl             publication   open publication licen[cs]e
ogl-game        game          open game licen[cs]e
openrail        openrail,rail (?:creativeml|bigscience|bigcode) open ?rail(?: m)?
bloom-rail-1.0  bloom         bloom rail (?:licen[cs]e )?v?1 0
llama           llama         llama [234](?: [123])? community licen[cs]e
gemma           gemma         gemma terms of use
ai2-impact      ai2           ai2 impact licen[cs]e
o-uda-1.0       uda,agreement o uda 1 0|open use of data agreement
dbcl-1.0        dbcl,contents dbcl v?1 0|database contents licen[cs]e
iodl-2.0        iodl,italian  (?:iodl|italian open data licen[cs]e) v?2 0
ogdl-taiwan-1.0 taiwan        open government data licen[cs]e taiwan|ogdl taiwan
godl-india      india         government open data licen[cs]e india
kogl            korea         korea open government licen[cs]e
singapore-open-data  singapore   singapore open data licen[cs]e
opl-uk-3.0      parliament    open parliament licen[cs]e(?: v3 0)?
ncgl-uk-2.0     government    non ?commercial government licen[cs]e
cc-sampling-plus  sampling    (?:cc|creative commons) sampling plus
cc-pddc         certification public domain dedication and certification
opencontent     opencontent   opencontent licen[cs]e
dsl             science       design science licen[cs]e
freebsd-doc     freebsd       freebsd documentation licen[cs]e
lgpllr          linguistic    lesser general public licen[cs]e for linguistic resources
ngpl            nethack       nethack general public licen[cs]e
aal             assurance     attribution assurance licen[cs]e
apl-1.0         adaptive      adaptive public licen[cs]e
aladdin         aladdin       aladdin free public licen[cs]e
arphic-1999     arphic        arphic public licen[cs]e
bitstream-vera  bitstream     bitstream vera (?:fonts? )?licen[cs]e
bittorrent      bittorrent    bittorrent open source licen[cs]e
bzip2-1.0.6     bzip2         bzip2 (?:and libbzip2 )?licen[cs]e
cal-1.0         autonomy      cryptographic autonomy licen[cs]e
catosl-1.1      trusted       computer associates trusted open source licen[cs]e
clartistic      clarified     clarified artistic licen[cs]e
cnri-python     cnri          cnri (?:python|open source) licen[cs]e
condor-1.1      condor        condor public licen[cs]e
cpol-1.02       cpol,project  cpol 1 02|code project open licen[cs]e
cua-opl-1.0     cua           cua office public licen[cs]e
d-fsl-1.0       freie         deutsche freie software lizenz
edl-1.0         eclipse       eclipse distribution licen[cs]e
entessa         entessa       entessa public licen[cs]e
erlpl-1.1       erlang        erlang public licen[cs]e
eudatagrid      datagrid      eu datagrid software licen[cs]e
frameworx-1.0   frameworx     frameworx open licen[cs]e
fsl-1.1         functional    functional source licen[cs]e
fsl-1.1         fsl           fsl 1 1 (?:mit|alv2|apache 2 0)
gsoap-1.3b      gsoap         gsoap public licen[cs]e
gust-font       gust          gust font licen[cs]e
hpnd            historical    historical permission notice and disclaimer
intel           intel         intel open source licen[cs]e
interbase-1.0   interbase     interbase public licen[cs]e
jasper-2.0      jasper        jasper licen[cs]e version 2 0
liliq           liliq         liliq (?:p|rplus|r) 1 1
lpl             lucent        lucent public licen[cs]e
miros           miros         miros licen[cs]e
motosoto        motosoto      motosoto (?:open source )?licen[cs]e
ms-lpl          microsoft     microsoft limited public licen[cs]e
ms-rsl          microsoft     microsoft reference source licen[cs]e
multics         multics       multics licen[cs]e
naumen          naumen        naumen public licen[cs]e
nokia           nokia         nokia open source licen[cs]e
nposl-3.0       profit        non profit open software licen[cs]e(?: 3 0)?
npsl            nmap          nmap public source licen[cs]e
ntp             ntp           ntp licen[cs]e
occt-pl         cascade       open cascade technology public licen[cs]e
oclc-2.0        oclc          oclc research public licen[cs]e
ogtsl           suite         open group test suite licen[cs]e
oset-pl-2.1     oset          oset public licen[cs]e
parity          parity        parity public licen[cs]e
prosperity      prosperity    prosperity public licen[cs]e
confluent-community  confluent   confluent community licen[cs]e
rsal            redis         redis source available licen[cs]e
rpsl-1.0        realnetworks  realnetworks public source licen[cs]e
rscpl           ricoh         ricoh source code public licen[cs]e
sendmail        sendmail      sendmail licen[cs]e
sgi-b           sgi           sgi free software licen[cs]e b
shl             solderpad     solderpad hardware licen[cs]e
simpl-2.0       simple        simple public licen[cs]e
sissl           sun           sun industry standards source licen[cs]e
sugarcrm-1.1.3  sugarcrm      sugarcrm public licen[cs]e
tapr-ohl-1.0    tapr          tapr open hardware licen[cs]e
tcl             tcl           tcl (?:tk )?licen[cs]e
ucl-1.0         upstream      upstream compatibility licen[cs]e
vsl-1.0         vovida        vovida software licen[cs]e
watcom-1.0      watcom        open watcom public licen[cs]e
wxwindows       wxwindows     wxwindows library licen[cs]e
xfree86-1.1     xfree86       xfree86 licen[cs]e
ypl             yahoo         yahoo public licen[cs]e
zend-2.0        zend          zend (?:engine )?licen[cs]e
zimbra          zimbra        zimbra public licen[cs]e
"""

# Licence exceptions: additional permissions granted on top of a licence.
_EXCEPTION_RULES = """
autoconf-exception     autoconf    autoconf (?:configure script )?exception
bison-exception        bison       bison (?:parser skeleton )?exception
classpath-exception    classpath   classpath exception
ecos-exception         ecos        ecos exception
font-exception         font        with (?:the )?font (?:embedding )?exception
gcc-exception          gcc         gcc runtime library exception|with gcc exception
libtool-exception      libtool     libtool exception
linux-syscall-note     syscall     linux syscall note
llvm-exception         llvm        with llvm exceptions?
ocaml-linking-exception  ocaml     ocaml (?:lgpl )?linking exception
openssl-exception      openssl     with (?:the )?openssl (?:linking )?exception
qt-exception           qt          qt (?:company )?l?gpl exception
universal-foss-exception  foss     universal foss exception
"""

_FAMILY_RULES = """
bsd               bsd             bsd (?:style )?licen[cs]ed?
creative-commons  commons         creative commons(?: licen[cs]e)?
public-domain     domain          (?:dedicated|released|placed|work is) (?:to|in|into) the public domain
public-domain     gemeinfrei      gemeinfrei
public-domain     domaine         dans le domaine public
public-domain     dominio         (?:en el|de) dominio público
reserved          vorbehalten     alle rechte vorbehalten
reserved          droits          tous droits r[eé]serv[eé]s
reserved          reservados      todos los derechos reservados|reservados todos los derechos
reserved          direitos        todos os direitos reservados
reserved          riservati       tutti i diritti (?:sono )?riservati
reserved          voorbehouden    alle rechten voorbehouden
reserved          wszelkie        wszelkie prawa zastrzeżone
reserved          alla            alla rättigheter förbehållna
reserved          forbeholdes     alle rettigheder forbeholdes
reserved          oikeudet        kaikki oikeudet pidätetään
reserved          vyhrazena       všechna práva vyhrazena
reserved          fenntartva      minden jog fenntartva
reserved          rezervate       toate drepturile (?:sunt )?rezervate
reserved          reservats       tots els drets reservats
proprietary       proprietary     proprietary and confidential|confidential and proprietary
eula              agreement       end user licen[cs]e agreement
"""

_HINT_RULES = """
copyright       copyright   copyright (?:c |© ?)?(?:19|20)[0-9][0-9]
copyright       ©           © (?:19|20)[0-9][0-9]
some-reserved   reserved    some rights reserved
non-commercial  commercial,noncommercial   for (?:personal (?:and )?)?non ?commercial (?:use|purposes) only
research-only   purposes    for (?:academic|research|educational) purposes only
no-redistribution   redistribute,redistributed   do not redistribute|may not be (?:[a-z]+ ){0,5}redistributed
no-mining       mining      text and data mining ~ (?:prohibited|reserved|not permitted)
by-permission   permission  (?:reprinted|reproduced|republished) (?:with|by) (?:kind )?permission
"""

# Each entry is (short name, full-name keywords, full-name pattern, versions).
_VERSIONED_LICENSES = (
    ("agpl", "affero", "(?:gnu )?affero (?:general public licen[cs]e|gpl)", "1.0 3.0"),
    (
        "lgpl",
        "lesser,library",
        "(?:gnu )?(?:lesser|library) (?:general public licen[cs]e|gpl)",
        "2.0 2.1 3.0",
    ),
    (
        "gpl",
        "general,gnu",
        "(?:gnu general|general|gnu) public licen[cs]e",
        "1.0 2.0 3.0",
    ),
    ("gfdl", "documentation", "(?:gnu )?free documentation licen[cs]e", "1.1 1.2 1.3"),
    ("apache", "apache", "apache (?:software )?licen[cs]e", "1.0 1.1 2.0"),
    ("mpl", "mozilla", "mozilla public licen[cs]e", "1.0 1.1 2.0"),
    ("epl", "eclipse", "eclipse public licen[cs]e", "1.0 2.0"),
    ("eupl", "european", "european union public licen[cs]e", "1.0 1.1 1.2"),
    (
        "cddl",
        "distribution",
        "common development and distribution licen[cs]e",
        "1.0 1.1",
    ),
    ("artistic", "artistic", "artistic licen[cs]e", "1.0 2.0"),
    ("afl", "academic", "academic free licen[cs]e", "2.1 3.0"),
    ("osl", "software", "open software licen[cs]e", "2.1 3.0"),
    ("ecl", "educational", "educational community licen[cs]e", "1.0 2.0"),
    ("ofl", "font", "(?:sil )?open font licen[cs]e", "1.0 1.1"),
    ("lppl", "latex", "latex project public licen[cs]e", "1.2 1.3c"),
    ("apsl", "apple", "apple public source licen[cs]e", "2.0"),
    ("zpl", "zope", "zope public licen[cs]e", "2.0 2.1"),
    (
        "cecill",
        "cecill",
        "cecill (?:free software )?licen[cs]e(?: agreement)?",
        "2.0 2.1",
    ),
    ("ogl", "government", "open government licen[cs]e", "2.0 3.0"),
)
# GNU short names are unambiguous, and their notices may include an "or later" clause.
_GNU_LICENSES = ("agpl", "lgpl", "gpl", "gfdl")

_CC_TERMS = {
    "by": "attribution",
    "nc": "non ?commercial",
    "nd": "no ?deriv[a-z]*(?: works)?",
    "sa": "share ?alike",
}
_CC_VARIANTS = ("by", "by sa", "by nd", "by nc", "by nc sa", "by nc nd")
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")


def _build_rule(
    label: str, keywords: str, pattern: str, priority: Priority, base: bool = False
) -> Rule:
    return Rule(
        label,
        keywords.split(","),
        pattern.replace(" ~", "(?: [^ ]+){0,12}?"),
        priority,
        base,
    )


def _parse_rules(lines: str, priority: Priority, base: bool = False) -> list[Rule]:
    return [
        _build_rule(*line.split(maxsplit=2), priority, base)
        for line in lines.strip().splitlines()
    ]


def _build_versioned_rules() -> Iterator[Rule]:
    for abbr, keywords, name, versions in _VERSIONED_LICENSES:
        for version in versions.split():
            label, (major, minor) = f"{abbr}-{version}", version.split(".")
            number_re = (
                f"{major}(?: 0|(?! [1-9] ))" if minor == "0" else f"{major} {minor}"
            )
            version_re = f"(?:version |ver |v ?)?{number_re}"
            notice_re = "(?: as published by the free software foundation)?(?: either)?"
            full_re = f"{name}(?: {abbr})?{notice_re} {version_re}|version {number_re} of the {name}"
            yield _build_rule(label, keywords, full_re, Priority.NAME)
            if abbr in _GNU_LICENSES:
                abbr_re = f"{abbr}(?: {version_re}|v?{number_re})"
                abbr_keywords = f"{abbr},{abbr}{major},{abbr}v{major}"
                later_suffix = "(?: of the license)? or (?:at your option )?(?:any )?(?:later|newer)"
                yield _build_rule(label, abbr_keywords, abbr_re, Priority.NAME)
                or_later_re = f"(?:{full_re}|{abbr_re}){later_suffix}"
                yield _build_rule(
                    f"{label}-or-later",
                    f"{keywords},{abbr_keywords}",
                    or_later_re,
                    Priority.NAME,
                )
            else:
                grant_re = f"(?:licen[cs]es?|identifier|under|under the|or) {abbr} {version_re}"
                yield _build_rule(
                    label,
                    abbr,
                    f"{grant_re}|{abbr} {version_re} licen[cs]ed?",
                    Priority.NAME,
                )
        yield _build_rule(abbr, keywords, name, Priority.FAMILY)
        if abbr in _GNU_LICENSES:
            yield _build_rule(
                abbr,
                abbr,
                f"(?:gnu|under|under the) {abbr}|{abbr} licen[cs]ed?",
                Priority.FAMILY,
            )


def _build_cc_rules() -> Iterator[Rule]:
    for variant in _CC_VARIANTS:
        label = "cc-" + variant.replace(" ", "-")
        long_form = " ".join(_CC_TERMS[term] for term in variant.split())
        name = f"(?:cc|creative commons|creativecommons org licenses) (?:{variant}|{long_form})"
        keywords = "cc,commons,creativecommons"
        for version in _CC_VERSIONS:
            versioned_re = (
                f"{name}(?: licen[cs]e)? (?:version |v ?)?{version.replace('.', ' ')}"
            )
            yield _build_rule(
                f"{label}-{version}", keywords, versioned_re, Priority.NAME
            )
        yield _build_rule(label, keywords, name, Priority.FAMILY)


RULES = (
    *_parse_rules(_BASE_RULES, Priority.FAMILY, base=True),
    *_parse_rules(_WORDING_RULES, Priority.WORDING),
    *_parse_rules(_NAME_RULES, Priority.NAME),
    *_parse_rules(_EXCEPTION_RULES, Priority.NAME),
    *_build_versioned_rules(),
    *_build_cc_rules(),
    *_parse_rules(_FAMILY_RULES, Priority.FAMILY),
    *_parse_rules(_HINT_RULES, Priority.HINT),
)
