"""The built-in license catalog and the spelling variants used to normalize license text."""

# Maps spelling variants found in license texts to their canonical form.
SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "fulfil": "fulfill",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "labour": "labor",
    "licence": "license",
    "licenced": "licensed",
    "licences": "licenses",
    "offence": "offense",
    "organisation": "organization",
    "practise": "practice",
    "programme": "program",
    "recognise": "recognize",
    "sublicence": "sublicense",
    "utilisation": "utilization",
    "whilst": "while",
    "wilful": "willful",
}

# Maps phrase variants to their canonical form. Matched after punctuation is stripped.
PHRASES = {
    "copyright owner": "copyright holder",
    "non commercial": "noncommercial",
    "non infringement": "noninfringement",
    "per cent": "percent",
    "sub license": "sublicense",
}

# SHA-256 of the canonical form of each license's published text, by SPDX identifier. A license
# has multiple digests if it is commonly published both with and without a title or appendix.
FULL_TEXT_DIGESTS = (
    ("Apache-2.0", "f213b407df637bc294997de205aecfc82e06a5e4ef6d75893ec348ca26dd13c2"),
    ("Apache-2.0", "24ba171ebbbd6eca7b8e3ff38b568cbcf55acee49ca31ff39168122f6ddc98fe"),
    (
        "Artistic-1.0-Perl",
        "b06eda62b7e0c69e6f8a5960610095b69349654af941a79eca834edcd5e64e49",
    ),
    (
        "BSD-2-Clause",
        "986c3c3199a93b916c8f2e0aeed57819bcbdcb2cd9d99902dcc9d74b53f93a74",
    ),
    (
        "BSD-3-Clause",
        "f94931e221f919e6cec5ca99e0ea7da1912b2c7d805cdaee8baf508c248bc1af",
    ),
    (
        "BSD-3-Clause",
        "d0a339eb5454123c6a1f2696aace557e0561866f3fe33b93ffad58ecfcab7060",
    ),
    (
        "BlueOak-1.0.0",
        "9d112ef603d3207d4e033c8a2a46961291832b2ee49b6047ca349781c7898a95",
    ),
    ("CC0-1.0", "39d45f9c62b038145006a228a201a41f601ba17dc8b3133443fa291466ba1913"),
    ("GFDL-1.2", "7bd3a9b625b0b9c72d575e34948a31aa1d9a92600e54323c0abd84a9844ce82d"),
    ("GFDL-1.3", "3e03599855be6f5154c1bba1c4189768a3518f5863527559438fa78fa2262af5"),
    ("GPL-1.0", "ac910954c3184907f3947de0193b0169b8c69656ff2de7f3330438f6ba4fb746"),
    ("GPL-2.0", "2e8e378a3d24393c0f3fd1439ffbe84e750886c09715e622426a6a0e54fa1bee"),
    ("GPL-3.0", "3695e90f7fe4b461853cec533de5675ab2b6b1fcafcb504d6c64ded76f675d64"),
    ("ISC", "217da0747cec63a2e734185db11cbaa819bcd9e5b83cd12f812128fffe66e26a"),
    ("ISC", "40e6eb51c3b409d93549806b55b249c261dab149d19b56cc163624f39a08b1db"),
    ("LGPL-2.0", "4a1b1cb15d45262f049457ae26945909d0e5af93e2e3fb5de82c9f72ac6bebe2"),
    ("LGPL-2.1", "f2755dc4b609b314faab32d30ca6d0466b60adc931cece2ea4f0b61f483bfc98"),
    ("LGPL-3.0", "cb8c0f424bdd5c42a0b18285893829d988e9fb9a00d0cd604a59ebe8da7eeb45"),
    ("MIT", "0cf21bdfd1964a97a8615e128534845826afbc887edc95aa5c925cbf64386b5c"),
    ("MIT", "35a446201226de6b27cfb7106d0f6c697f63bfeac2913dcf89024911e66ef164"),
    ("MIT", "6ad3654379e72bbdf8478d5c90fb1e2525aba033fbe675e0ef2248aac67c0f6f"),
    ("MIT", "6c833965e9ca4cf8095655005226f24fe8bf7b1605dbe513204837a7371fa127"),
    ("MPL-1.1", "62e2802cbb249756b638ee6774f0cef71b44219661ce20a155cfc6c54f18e6df"),
    ("MPL-2.0", "b5f4b35795659d48f2bcabd278231aea863d9491826bdcc0924c2d708edb362d"),
    ("Unlicense", "e2380bdfe57ca73b01d0b1848a4ee630998d729b260e63082b9267100b4a7229"),
)

# The aliases that notices use for each license, and the versions that may follow them.
_NAMES = {
    "AGPL-{}": (("GNU Affero General Public License", "GNU AGPL", "AGPL"), ("3.0",)),
    "Apache-{}": (("Apache License", "Apache"), ("1.1", "2.0")),
    "BSD-2-Clause": (("BSD 2-Clause License", "2-Clause BSD License"), ()),
    "BSD-3-Clause": (("BSD 3-Clause License", "3-Clause BSD License"), ()),
    "CC0-{}": (("CC0", "Creative Commons Zero"), ("1.0",)),
    "GFDL-{}": (("GNU Free Documentation License", "GFDL"), ("1.2", "1.3")),
    "GPL-{}": (("GNU General Public License", "GNU GPL", "GPL"), ("2.0", "3.0")),
    "ISC": (("ISC License",), ()),
    "LGPL-{}": (
        ("GNU Lesser General Public License", "GNU LGPL", "LGPL"),
        ("2.1", "3.0"),
    ),
    "MIT": (("MIT License", "MIT"), ()),
    "MPL-{}": (("Mozilla Public License", "MPL"), ("1.1", "2.0")),
} | {
    f"CC-{terms}-{{}}": ((f"CC {terms}",), ("2.0", "3.0", "4.0"))
    for terms in ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")
}
_NOTICE_PREFIXES = [
    f"{subject}{verb} under {article}"
    for subject in ("", "This work is ", "This project is ", "This software is ")
    for verb in ("distributed", "licensed", "released")
    for article in ("", "the ")
]


def notices() -> list[tuple[str, str]]:
    """Return (SPDX identifier, one-line license notice) pairs."""
    aliases = {}
    for license_id, (names, versions) in _NAMES.items():
        if not versions:
            aliases[license_id] = names
        for version in versions:
            aliases[license_id.format(version)] = [
                f"{name} {version_prefix}{version_number}"
                for name in names
                for version_prefix in ("", "version ", "v")
                for version_number in sorted({version, version.removesuffix(".0")})
            ]
    return [
        ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
        *(
            (license_id, f"SPDX-License-Identifier: {license_id}")
            for license_id in aliases
        ),
        *(
            (license_id, prefix + name)
            for license_id, names in aliases.items()
            for name in names
            for prefix in _NOTICE_PREFIXES
        ),
    ]
