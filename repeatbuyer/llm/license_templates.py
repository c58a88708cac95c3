"""Official names and standard notices of common licences."""

from typing import NamedTuple


class Template(NamedTuple):
    """Reference text used to detect a licence.

    A template without ``key_phrases`` is a licence name and must match word for word. A template
    with ``key_phrases`` is a notice and allows fuzzy matches that contain every key phrase. In both
    cases, ``text`` must have at least two words.
    """

    label: str
    text: str
    key_phrases: tuple[str, ...] = ()


def _gnu_notice(label: str, name: str) -> Template:
    text = (
        "This program is free software: you can redistribute it and/or modify it under the terms "
        f"of the {name} as published by the Free Software Foundation"
    )
    return Template(label, text, (name, "redistribute it"))


def _creative_commons(
    variant_code: str, variant_name: str
) -> tuple[Template, Template]:
    label = f"cc-by-{variant_code}"
    return Template(label, label), Template(
        label, f"Creative Commons Attribution-{variant_name}"
    )


# Licence names that are counted separately in licence reports.
BASE_NAMES = (
    Template("gpl", "GNU General Public License"),
    Template("apache", "Apache License"),
    Template("cc-by", "CC BY"),
    Template("mit", "MIT License"),
)

TEMPLATES = (
    *BASE_NAMES,
    Template("lgpl", "GNU Lesser General Public License"),
    Template("agpl", "GNU Affero General Public License"),
    Template("mpl", "Mozilla Public License"),
    Template("epl", "Eclipse Public License"),
    Template("bsd", "BSD License"),
    Template("isc", "ISC License"),
    Template("cc0", "CC0 1.0"),
    Template("cc-by", "Creative Commons Attribution"),
    *_creative_commons("sa", "ShareAlike"),
    *_creative_commons("nc", "NonCommercial"),
    *_creative_commons("nd", "NoDerivatives"),
    Template("all-rights-reserved", "All rights reserved"),
    _gnu_notice("gpl", "GNU General Public License"),
    _gnu_notice("lgpl", "GNU Lesser General Public License"),
    _gnu_notice("agpl", "GNU Affero General Public License"),
    Template(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
        "file except in compliance with the License.",
        ("Apache License", "in compliance with"),
    ),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
        ("hereby granted, free of charge", "without restriction"),
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("source and binary forms", "are permitted"),
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("for any purpose", "with or without fee is hereby granted"),
    ),
    Template(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ("subject to the terms", "Mozilla Public License"),
    ),
    Template(
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, including "
        "commercial applications, and to alter it and redistribute it freely",
        ("including commercial applications", "redistribute it freely"),
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        ("free and unencumbered", "public domain"),
    ),
)
