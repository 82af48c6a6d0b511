"""Templates for common licence notices, and hard negatives for classifier training."""

# Standard notices and opening sentences of public licences, by family.
NOTICES = {
    "AGPL": (
        "Licensed under the GNU Affero General Public License",
        "under the terms of the GNU Affero General Public License as published by the Free "
        "Software Foundation",
        "SPDX-License-Identifier: AGPL",
    ),
    "Apache": (
        "Licensed under the Apache License, Version 2.0",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license "
        "agreements",
        "SPDX-License-Identifier: Apache",
    ),
    "BSD": (
        "Licensed under the BSD License",
        "Use of this source code is governed by a BSD-style license",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        "SPDX-License-Identifier: BSD",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0",
        "licensed under a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0",
        "Licensed under CC BY-NC-SA 4.0",
        "Licensed under CC BY-NC-ND 4.0",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International "
        "License",
        "licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 "
        "International License",
    ),
    "CC-BY-ND": (
        "Licensed under CC BY-ND 4.0",
        "licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0",
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
        "Text is available under the Creative Commons Attribution-ShareAlike License",
    ),
    "GFDL": (
        "Licensed under the GNU Free Documentation License",
        "Permission is granted to copy, distribute and/or modify this document under the terms of "
        "the GNU Free Documentation License",
    ),
    "GPL": (
        "Licensed under the GNU General Public License",
        "under the terms of the GNU General Public License as published by the Free Software "
        "Foundation",
        "SPDX-License-Identifier: GPL",
    ),
    "ISC": (
        "Licensed under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        "SPDX-License-Identifier: ISC",
    ),
    "LGPL": (
        "Licensed under the GNU Lesser General Public License",
        "under the terms of the GNU Lesser General Public License as published by the Free "
        "Software Foundation",
        "SPDX-License-Identifier: LGPL",
    ),
    "MIT": (
        "Licensed under the MIT License",
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
        "SPDX-License-Identifier: MIT",
    ),
    "MPL": (
        "Licensed under the Mozilla Public License",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
        "SPDX-License-Identifier: MPL",
    ),
    "Proprietary": (
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Todos los derechos reservados",
        "Tous droits réservés",
    ),
    "Public-Domain": (
        "Dedicated to the public domain under CC0 1.0 Universal",
        "This is free and unencumbered software released into the public domain",
        "SPDX-License-Identifier: CC0",
    ),
}

# Sentences that use licence vocabulary without declaring one of the families above.
HARD_NEGATIVES = (
    "You need a license to drive under the law of this state",
    "The restaurant is licensed to sell wine to the general public",
    "Licensed under the terms of a separate agreement",
    "Released under the Example Community License, Version 2.0",
    "See the license file for details",
    "SPDX-License-Identifier: NOASSERTION",
    "A team at MIT released the study",
    "The Apache lived in the mountains under their own law",
    "A gnu is an antelope",
    "All seats are reserved and all citizens have rights",
    "The commons were a creative place",
    "Version 4.0 was published by the foundation",
    "Permission was granted to use the source of the river",
    "Mozilla and BSD are free software",
    "The domain is open to the public",
    "Send a copy by cc to any person",
)
