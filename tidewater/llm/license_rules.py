"""Signature rules for licence mentions.

A licence family has a label, the keyword without which none of its rules can
match, and a regex for its name. Every family yields one rule per form in which
licences are named: a licence tag, a grant ("licensed under ..."), a link and
the bare name. Short names, other word orders and the licences' own addresses
are listed beside the families. Forms come in order of how sure they are. All
patterns run on text that has been lower-cased within ASCII, and their group is
the name or identifier itself, so that licences named together stay apart.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

# label, keyword, regex of the name, regex of the tag's identifier
FAMILIES = [
    ("afl", "academic free", r"academic free licen[cs]e", r"afl-[123]\.\d"),
    ("agpl", "affero", r"(?:gnu )?affero general public licen[cs]e", r"agpl-[13]\.0(?:-only|-or-later)?"),
    ("apache", "apache", r"apache(?: software)? licen[cs]e", r"apache-[12]\.\d"),
    ("apsl", "apple public", r"apple public source licen[cs]e", r"apsl-[12]\.\d"),
    ("artistic", "artistic", r"(?:the )?(?:clarified )?artistic licen[cs]e", r"artistic-[12]\.0"),
    ("beerware", "beer", r"beer-?ware licen[cs]e", r"beerware"),
    ("blueoak", "blue oak", r"blue oak model licen[cs]e", r"blueoak-1\.0\.0"),
    ("bsd-2-clause", "bsd", r"(?:simplified|freebsd|2-clause|two-clause) bsd licen[cs]e", r"bsd-2-clause"),
    ("bsd-3-clause", "bsd", r"(?:new|revised|modified|3-clause|three-clause) bsd licen[cs]e", r"bsd-3-clause"),
    ("bsd-4-clause", "bsd", r"(?:original|4-clause|four-clause) bsd licen[cs]e", r"bsd-4-clause"),
    ("bsd", "bsd", r"bsd(?:-style)? licen[cs]e", r"0?bsd"),
    ("bsl", "boost", r"boost software licen[cs]e", r"bsl-1\.0"),
    ("busl", "business source", r"business source licen[cs]e", r"busl-1\.1"),
    ("bzip2", "bzip2", r"bzip2 licen[cs]e", r"bzip2-1\.0\.[56]"),
    ("cc-by-nc-nd", "noncommercial", r"attribution-noncommercial-noderiv(?:ative)?s", r"cc-by-nc-nd-[1234]\.0"),
    ("cc-by-nc-sa", "noncommercial", r"attribution-noncommercial-sharealike", r"cc-by-nc-sa-[1234]\.0"),
    ("cc-by-nc", "noncommercial", r"creative commons attribution-noncommercial", r"cc-by-nc-[1234]\.0"),
    ("cc-by-nd", "noderiv", r"creative commons attribution-noderiv(?:ative)?s", r"cc-by-nd-[1234]\.0"),
    ("cc-by-sa", "sharealike", r"creative commons attribution-sharealike", r"cc-by-sa-[1234]\.0"),
    ("cc-by", "creative commons", r"creative commons attribution", r"cc-by-[1234]\.0"),
    ("cc0", "cc0", r"cc0(?: 1\.0)?(?: universal)?", r"cc0-1\.0"),
    ("cddl", "common development", r"common development and distribution licen[cs]e", r"cddl-1\.[01]"),
    ("cecill", "cecill", r"cecill(?:-[bc])?(?: free software)? licen[cs]e", r"cecill-[12bc](?:\.\d)?"),
    ("cpal", "common public attribution", r"common public attribution licen[cs]e", r"cpal-1\.0"),
    ("cpl", "common public", r"common public licen[cs]e", r"cpl-1\.0"),
    ("curl", "curl", r"curl licen[cs]e", r"curl"),
    ("ecl", "educational community", r"educational community licen[cs]e", r"ecl-[12]\.0"),
    ("efl", "eiffel", r"eiffel forum licen[cs]e", r"efl-[12]\.0"),
    ("elastic", "elastic", r"elastic licen[cs]e", r"elastic-2\.0"),
    ("epl", "eclipse", r"eclipse public licen[cs]e", r"epl-[12]\.0"),
    ("eupl", "european union public", r"european union public licen[cs]e", r"eupl-1\.[012]"),
    ("fsfap", "all-permissive", r"(?:gnu )?all-permissive licen[cs]e", r"fsfap"),
    ("gfdl", "free documentation", r"(?:gnu )?free documentation licen[cs]e", r"gfdl-1\.[123](?:-only|-or-later)?"),
    ("gpl-2", "general public", r"(?:gnu )?general public licen[cs]e,?(?: as published[^.]{0,60}?)? v(?:ersion )?2",
     r"gpl-2\.0(?:-only|-or-later)?"),
    ("gpl-3", "general public", r"(?:gnu )?general public licen[cs]e,?(?: as published[^.]{0,60}?)? v(?:ersion )?3",
     r"gpl-3\.0(?:-only|-or-later)?"),
    ("gpl", "general public", r"gnu general public licen[cs]e", r"gpl"),
    ("hpnd", "historical permission", r"historical permission notice and disclaimer", r"hpnd"),
    ("icu", "icu", r"icu licen[cs]e", r"icu"),
    ("ijg", "independent jpeg", r"independent jpeg group licen[cs]e", r"ijg"),
    ("ipl", "ibm public", r"ibm public licen[cs]e", r"ipl-1\.0"),
    ("isc", "isc", r"isc licen[cs]e", r"isc"),
    ("json", "json", r"json licen[cs]e", r"json"),
    ("lgpl-2", "lesser general", r"lesser general public licen[cs]e,?(?: as published[^.]{0,60}?)? v(?:ersion )?2",
     r"lgpl-2\.[01](?:-only|-or-later)?"),
    ("lgpl-3", "lesser general", r"lesser general public licen[cs]e,?(?: as published[^.]{0,60}?)? v(?:ersion )?3",
     r"lgpl-3\.0(?:-only|-or-later)?"),
    ("lgpl", "lesser general", r"(?:gnu )?(?:lesser|library) general public licen[cs]e", r"lgpl"),
    ("libpng", "libpng", r"(?:png reference library|libpng) licen[cs]e", r"libpng(?:-2\.0)?"),
    ("lppl", "latex project", r"latex project public licen[cs]e", r"lppl-1\.\d[ac]?"),
    ("mit-0", "mit no attribution", r"mit no attribution licen[cs]e", r"mit-0"),
    ("mit", "mit", r"mit licen[cs]e", r"mit"),
    ("mpl-1", "mozilla", r"mozilla public licen[cs]e,? v(?:ersion |\. ?)?1", r"mpl-1\.[01]"),
    ("mpl-2", "mozilla", r"mozilla public licen[cs]e,? v(?:ersion |\. ?)?2", r"mpl-2\.0"),
    ("mpl", "mozilla", r"mozilla public licen[cs]e", r"mpl"),
    ("ms-pl", "microsoft public", r"microsoft public licen[cs]e", r"ms-pl"),
    ("ms-rl", "microsoft reciprocal", r"microsoft reciprocal licen[cs]e", r"ms-rl"),
    ("mulan", "mulan", r"mulan permissive software licen[cs]e", r"mulanpsl-[12]\.0"),
    ("ncsa", "ncsa", r"(?:university of illinois/)?ncsa open source licen[cs]e", r"ncsa"),
    ("npl", "netscape", r"netscape public licen[cs]e", r"npl-1\.[01]"),
    ("odbl", "open database", r"open database licen[cs]e", r"odbl-1\.0"),
    ("odc-by", "open data commons attribution", r"open data commons attribution licen[cs]e", r"odc-by-1\.0"),
    ("ofl", "open font", r"(?:sil )?open font licen[cs]e", r"ofl-1\.[01]"),
    ("openssl", "openssl", r"openssl licen[cs]e", r"openssl"),
    ("osl", "open software", r"open software licen[cs]e", r"osl-[123]\.\d"),
    ("pddl", "public domain dedication", r"public domain dedication and licen[cs]e", r"pddl-1\.0"),
    ("php", "php", r"php licen[cs]e", r"php-3\.0[01]?"),
    ("postgresql", "postgresql", r"postgresql licen[cs]e", r"postgresql"),
    ("psf", "python software foundation", r"python software foundation licen[cs]e", r"(?:psf|python)-2\.0"),
    ("qpl", "q public", r"q public licen[cs]e", r"qpl-1\.0"),
    ("rpl", "reciprocal public", r"reciprocal public licen[cs]e", r"rpl-1\.[15]"),
    ("ruby", "ruby", r"ruby licen[cs]e", r"ruby"),
    ("sleepycat", "sleepycat", r"sleepycat licen[cs]e", r"sleepycat"),
    ("sspl", "server side public", r"server side public licen[cs]e", r"sspl-1\.0"),
    ("unlicense", "unlicense", r"the unlicense", r"unlicense"),
    ("upl", "universal permissive", r"universal permissive licen[cs]e", r"upl-1\.0"),
    ("vim", "vim", r"vim licen[cs]e", r"vim"),
    ("w3c", "w3c", r"w3c software (?:notice and )?licen[cs]e", r"w3c"),
    ("wtfpl", "wtfpl", r"do what the f\S* you want to public licen[cs]e", r"wtfpl"),
    ("x11", "x11", r"x11 licen[cs]e", r"x11"),
    ("zlib", "zlib", r"zlib(?:/libpng)? licen[cs]e", r"zlib"),
    ("zpl", "zope", r"zope public licen[cs]e", r"zpl-[12]\.\d"),
]

# Between a short name and its version: "GPLv3", "GPL-3.0", "GPL, version 3".
V = r"[\s,-]{0,2}(?:v(?:ersion|er)?\.?\s?)?"
NC, ND, SA = r"non[\W_]?commercial", r"no[\W_]?deriv\w*", r"share[\W_]?alike"

# label, keywords (joined by +), regex: names that mean a licence wherever they stand
SHORT_NAMES = [
    ("afl", "afl", rf"afl{V}[123]\.\d"),
    ("agpl", "agpl", rf"agpl(?:{V}[13](?:\.0)?)?"),
    ("apache", "apache", rf"apache(?:{V}2\.0|[\s-]?v2|-2)(?: licen[cs]e)?"),
    ("apache", "apache", r"apache[\s-]licen[cs]ed"),
    ("apache", "asl", rf"asl{V}2\.0"),
    ("apsl", "apsl", rf"apsl(?:{V}[12]\.\d)?"),
    ("artistic", "artistic", rf"artistic{V}[12]\.0"),
    ("bsd-2-clause", "bsd", r"bsd(?: licen[cs]e)?[\s(-]+(?:2|two)[\s-]clause(?: licen[cs]e)?"),
    ("bsd-2-clause", "bsd", r"(?:2|two)[\s-]clause[\s-]bsd(?: licen[cs]e)?"),
    ("bsd-3-clause", "bsd", r"bsd(?: licen[cs]e)?[\s(-]+(?:3|three)[\s-]clause(?: licen[cs]e)?"),
    ("bsd-3-clause", "bsd", r"(?:3|three)[\s-]clause[\s-]bsd(?: licen[cs]e)?"),
    ("bsd-4-clause", "bsd", r"bsd(?: licen[cs]e)?[\s(-]+(?:4|four)[\s-]clause(?: licen[cs]e)?"),
    ("bsd-4-clause", "bsd", r"(?:4|four)[\s-]clause[\s-]bsd(?: licen[cs]e)?"),
    ("bsd", "bsd", r"bsd[\s-]licen[cs]ed"),
    ("bsl", "boost", r"boost licen[cs]e"),
    ("bsl", "bsl-1.0", r"bsl-1\.0"),
    ("busl", "busl", rf"busl(?:{V}1\.1)?"),
    ("cc-by-nc-nd", "cc+nc+nd", r"cc[\W_]*by[\W_]*(?:nc[\W_]*nd|nd[\W_]*nc)"),
    ("cc-by-nc-sa", "cc+nc+sa", r"cc[\W_]*by[\W_]*(?:nc[\W_]*sa|sa[\W_]*nc)"),
    ("cc-by-nc", "cc+nc", r"cc[\W_]*by[\W_]*nc"),
    ("cc-by-nd", "cc+nd", r"cc[\W_]*by[\W_]*nd"),
    ("cc-by-sa", "cc+sa", r"cc[\W_]*by[\W_]*sa"),
    ("cc-by", "cc by", r"cc by"),
    ("cc-by", "cc-by", r"cc-by"),
    ("cc-by-nc-nd", "commons", r"creative commons by[\W_]nc[\W_]nd"),
    ("cc-by-nc-sa", "commons", r"creative commons by[\W_]nc[\W_]sa"),
    ("cc-by-nc", "commons", r"creative commons by[\W_]nc"),
    ("cc-by-nd", "commons", r"creative commons by[\W_]nd"),
    ("cc-by-sa", "commons", r"creative commons by[\W_]sa"),
    ("cc-by-nc-nd", "attribution+commercial", rf"(?:creative commons )?attribution[\W_]+{NC}[\W_]+{ND}"),
    ("cc-by-nc-sa", "attribution+commercial", rf"(?:creative commons )?attribution[\W_]+{NC}[\W_]+{SA}"),
    ("cc-by-nc", "attribution+commercial", rf"(?:creative commons )?attribution[\W_]+{NC}"),
    ("cc-by-nd", "attribution+deriv", rf"(?:creative commons )?attribution[\W_]+{ND}"),
    ("cc-by-sa", "attribution+alike", rf"(?:creative commons )?attribution[\W_]+{SA}"),
    ("cc0", "cc-0", r"cc-0"),
    ("cddl", "cddl", rf"cddl(?:{V}1\.[01])?"),
    ("cecill", "cecill", r"cecill(?:-[bc12])?"),
    ("ecl", "ecl", rf"ecl{V}2\.0"),
    ("epl", "epl", rf"epl{V}[12]\.0"),
    ("eupl", "eupl", rf"eupl(?:{V}1\.[012])?"),
    ("gfdl", "gfdl", rf"gfdl(?:{V}1\.[123])?"),
    ("gpl-2", "gpl", rf"gpl{V}2(?:\.0)?"),
    ("gpl-3", "gpl", rf"gpl{V}3(?:\.0)?"),
    ("gpl", "gpl", r"gpl"),
    ("isc", "isc", r"isc[\s-]licen[cs]ed"),
    ("lgpl-2", "lgpl", rf"lgpl{V}2(?:\.[01])?"),
    ("lgpl-3", "lgpl", rf"lgpl{V}3(?:\.0)?"),
    ("lgpl", "lgpl", r"lgpl"),
    ("lppl", "lppl", rf"lppl(?:{V}1\.\d[ac]?)?"),
    ("mit-0", "mit-0", r"mit-0"),
    ("mit", "mit", r"mit(?:[\s-]licen[cs]ed|-style licen[cs]e|/(?:x11|expat)(?: licen[cs]e)?)"),
    ("mit", "expat", r"expat licen[cs]e"),
    ("mpl-1", "mpl", rf"mpl{V}1\.[01]"),
    ("mpl-2", "mpl", rf"mpl{V}2(?:\.0)?"),
    ("ms-pl", "ms-pl", r"ms-pl"),
    ("ms-rl", "ms-rl", r"ms-rl"),
    ("mulan", "mulan", rf"mulan ?psl(?:{V}[12])?"),
    ("odbl", "odbl", rf"odbl(?:{V}1\.0)?"),
    ("odc-by", "odc-by", r"odc-by"),
    ("ofl", "ofl", rf"(?:sil )?ofl{V}1\.[01]"),
    ("ofl", "sil ofl", r"sil ofl"),
    ("osl", "osl", rf"osl{V}[123]\.\d"),
    ("pddl", "pddl", rf"pddl{V}1\.0"),
    ("psf", "psf", r"psf licen[cs]e"),
    ("sspl", "sspl", rf"sspl(?:{V}1(?:\.0)?)?"),
    ("unlicense", "unlicense", r"unlicense"),
    ("upl", "upl-1.0", r"upl-1\.0"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("zpl", "zpl", rf"zpl{V}[12]\.\d"),
]

# label, keyword, regex: names that mean a licence only where one is expected
NAMES_IN_PLACE = [
    ("apache", "apache", r"apache(?: 2)?"),
    ("artistic", "artistic", r"artistic"),
    ("beerware", "beerware", r"beerware"),
    ("bsd", "bsd", r"0?bsd"),
    ("bsl", "boost", r"boost"),
    ("curl", "curl", r"curl"),
    ("epl", "epl", r"epl"),
    ("hpnd", "hpnd", r"hpnd"),
    ("icu", "icu", r"icu"),
    ("ijg", "ijg", r"ijg"),
    ("isc", "isc", r"isc"),
    ("json", "json", r"json"),
    ("libpng", "libpng", r"libpng"),
    ("mit", "mit", r"mit"),
    ("mpl", "mpl", r"mpl"),
    ("ncsa", "ncsa", r"ncsa"),
    ("ofl", "ofl", r"ofl"),
    ("openssl", "openssl", r"openssl"),
    ("php", "php", r"php"),
    ("postgresql", "postgresql", r"postgresql"),
    ("psf", "psf", r"psf(?:-2\.0)?"),
    ("ruby", "ruby", r"ruby"),
    ("sleepycat", "sleepycat", r"sleepycat"),
    ("vim", "vim", r"vim"),
    ("w3c", "w3c", r"w3c"),
    ("x11", "x11", r"x11"),
    ("zlib", "zlib", r"zlib"),
]

# label, start of an address that catalogues don't share, which is its keyword too
ADDRESSES = [
    ("agpl", "gnu.org/licenses/agpl"),
    ("apache", "apache.org/licenses"),
    ("blueoak", "blueoakcouncil.org/license/1.0.0"),
    ("bsd", "opensource.org/licenses/bsd-license"),
    ("bsl", "boost.org/license_1_0"),
    ("busl", "mariadb.com/bsl11"),
    ("cc-by-nc-nd", "creativecommons.org/licenses/by-nc-nd"),
    ("cc-by-nc-nd", "creativecommons.org/licenses/by-nd-nc"),
    ("cc-by-nc-sa", "creativecommons.org/licenses/by-nc-sa"),
    ("cc-by-nc", "creativecommons.org/licenses/by-nc"),
    ("cc-by-nd", "creativecommons.org/licenses/by-nd"),
    ("cc-by-sa", "creativecommons.org/licenses/by-sa"),
    ("cc-by", "creativecommons.org/licenses/by"),
    ("cc0", "creativecommons.org/publicdomain/zero"),
    ("elastic", "elastic.co/licensing/elastic-license"),
    ("epl", "eclipse.org/legal/epl-2.0"),
    ("epl", "eclipse.org/legal/epl-v10"),
    ("epl", "eclipse.org/legal/epl-v20"),
    ("gfdl", "gnu.org/licenses/fdl-1.3"),
    ("gfdl", "gnu.org/licenses/fdl"),
    ("gfdl", "gnu.org/copyleft/fdl"),
    ("gpl", "gnu.org/copyleft/gpl"),
    ("json", "json.org/license"),
    ("lgpl", "gnu.org/copyleft/lesser"),
    ("lppl", "latex-project.org/lppl"),
    ("mit", "opensource.org/licenses/mit-license"),
    ("mpl-1", "mozilla.org/mpl/1.1"),
    ("mpl-2", "mozilla.org/mpl/2.0"),
    ("mpl-2", "mozilla.org/en-us/mpl/2.0"),
    ("mpl", "mozilla.org/mpl"),
    ("odbl", "opendatacommons.org/licenses/odbl"),
    ("odc-by", "opendatacommons.org/licenses/by"),
    ("ofl", "scripts.sil.org/ofl"),
    ("ofl", "openfontlicense.org"),
    ("pddl", "opendatacommons.org/licenses/pddl"),
    ("php", "php.net/license"),
    ("postgresql", "postgresql.org/about/licence"),
    ("unlicense", "unlicense.org"),
    ("wtfpl", "wtfpl.net"),
    ("zlib", "zlib.net/zlib_license"),
]

# Words begin and end where letters and digits do.
START, END = r"(?<![^\W_])", r"(?![^\W_])"
# What may stand before a licence in a list: "MIT or ...", "Apache 2.0 and ...", "MIT/..."
OTHERS = r"(?:[^\s/]+(?: v?[\d.]+)?(?: (?:or|and|with) |/))*"
UNDER = (r"(?:licen[cs]ed|released|distributed|available|redistributed?) under "
         r"(?:the |an? )?(?:terms of )?(?:the |an? )?")

# form, its confidence, the pattern around a family's name or identifier
TAG = ("tag", 1.0, r"spdx-license-identifier:\s*(?:\S+ (?:or|and|with) )*\(*({identifier})(?![\w-]|\.\d)")
GRANT = ("grant", 0.95, UNDER + r"({name})")
LINK = ("link", 0.9, r"(?:(?:opensource|spdx|creativecommons|gnu|apache|mozilla)\.org|choosealicense\.com)/(?:\S{{0,20}}/)?"
                     r"licenses?/\S{{0,20}}?\b({identifier})(?![\w-]|\.\d)")
NAME = ("name", 0.8, r"\b({name})\b")
FIELD = ("field", 0.9, r"licen[cs]es?[\"']?\s?[:=]\s?[\"'(\[]*" + OTHERS + "({name})" + END)
SHORT_GRANT = ("grant", 0.95, UNDER + OTHERS + "({name})" + END)
SHORT_NAME = ("name", 0.8, START + "({name})" + END)


@dataclass(frozen=True)
class Rule:
    """Earlier rules have priority over later ones. The pattern's group is what
    the rule detects."""

    label: str
    form: str
    keywords: tuple[str, ...]
    confidence: float
    pattern: re.Pattern[str]


def signature_rules() -> list[Rule]:
    """All rules in order of priority: by form, then as the tables stand."""
    rules = []

    def add(form: tuple[str, float, str], label: str, keywords: tuple[str, ...], **parts: str) -> None:
        name, confidence, around = form
        rules.append(Rule(label, name, keywords, confidence, re.compile(around.format(**parts))))

    for label, _, _, identifier in FAMILIES:
        add(TAG, label, ("spdx-license-identifier",), identifier=identifier)
    for label, keyword, name, _ in FAMILIES:
        add(GRANT, label, (keyword,), name=name)
    for form, keyword in ((SHORT_GRANT, " under "), (FIELD, "licen")):
        for label, keywords, name in SHORT_NAMES + NAMES_IN_PLACE:
            add(form, label, (keyword, *keywords.split("+")), name=name)
    for label, _, _, identifier in FAMILIES:
        # catalogues also write 2-0 for 2.0
        add(LINK, label, ("/license",), identifier=identifier.replace(r"\.", "[.-]"))
    for label, address in ADDRESSES:
        add(("link", LINK[1], r"({name})(?![\w-])"), label, (address,), name=re.escape(address))
    for label, keyword, name, _ in FAMILIES:
        add(NAME, label, (keyword,), name=name)
    for label, keywords, name in SHORT_NAMES:
        add(SHORT_NAME, label, tuple(keywords.split("+")), name=name)
    return rules
