"""Standard license notices and hard negatives for the license classifier."""

# Recommended notices, license excerpts and common short references for each license family.
# They serve as both the training examples and the templates used to confirm predictions.
TEMPLATES = {
    "MIT": (
        "Licensed under the MIT License.",
        "This project is released under the terms of the MIT license.",
        "SPDX-License-Identifier: MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction.",
    ),
    "Apache": (
        "Licensed under the Apache License, Version 2.0.",
        "Distributed under the Apache 2.0 license.",
        "SPDX-License-Identifier: Apache-2.0",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license "
        "agreements.",
    ),
    "BSD": (
        "Licensed under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license.",
        "SPDX-License-Identifier: BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met.",
    ),
    "ISC": (
        "Licensed under the ISC License.",
        "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted.",
    ),
    "GPL": (
        "Licensed under the GNU General Public License.",
        "Distributed under the GNU GPL, version 2.",
        "Licensed under the GPLv3.",
        "SPDX-License-Identifier: GPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation.",
    ),
    "LGPL": (
        "Licensed under the GNU Lesser General Public License.",
        "Distributed under the GNU LGPL, version 2.1.",
        "SPDX-License-Identifier: LGPL-3.0",
        "This library is free software; you can redistribute it and/or modify it under the terms "
        "of the GNU Lesser General Public License as published by the Free Software Foundation.",
    ),
    "AGPL": (
        "Licensed under the GNU Affero General Public License.",
        "Distributed under the GNU AGPL, version 3.",
        "SPDX-License-Identifier: AGPL-3.0",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU Affero General Public License as published by the Free Software Foundation.",
    ),
    "MPL": (
        "Licensed under the Mozilla Public License.",
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    "CC-BY": (
        "Licensed under CC BY 4.0.",
        "Available under a Creative Commons Attribution license.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-SA": (
        "Licensed under CC BY-SA 4.0.",
        "Available under the Creative Commons Attribution-ShareAlike license.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International "
        "License.",
    ),
    "CC-BY-NC": (
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY-NC-SA 4.0.",
        "Licensed under CC BY-NC-ND 4.0.",
        "Available under the Creative Commons Attribution-NonCommercial license.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
        "International License.",
    ),
    "CC-BY-ND": (
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 "
        "International License.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work is dedicated to the public domain.",
        "CC0 1.0 Universal Public Domain Dedication",
        "SPDX-License-Identifier: CC0-1.0",
    ),
    "proprietary": (
        "All rights reserved.",
        "Alle Rechte vorbehalten.",
        "Tous droits réservés.",
        "Todos los derechos reservados.",
        "No part of this publication may be reproduced without the prior written permission of "
        "the publisher.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
    ),
}

# Synthetic sentences with overlapping vocabulary, and notices for licenses not listed above.
HARD_NEGATIVES = (
    "You need a valid driving license to rent a car.",
    "The bar is licensed under the local liquor act.",
    "Only licensed electricians may do this work.",
    "She studied physics at MIT and later taught there.",
    "Wir fahren mit dem Zug und mit dem Rad.",
    "The Apache people live in the south-west.",
    "Restart the Apache web server after you modify this file.",
    "The gnu is a large antelope of the African plains.",
    "GNU tools are available on BSD and Linux systems.",
    "The museum is open to the general public free of charge.",
    "Of the two evils, choose the lesser.",
    "The general was released under the terms of the treaty.",
    "Version 2.0 of this program was released in March.",
    "Upgrade from version 3 to 4.0 before you use this library.",
    "All human beings are born free and equal in dignity and rights.",
    "All seats in the first row are reserved.",
    "Les droits de tous les citoyens sont garantis.",
    "Todos los ciudadanos tienen derechos.",
    "Alle Menschen haben gleiche Rechte.",
    "Permission to land was granted without any delay.",
    "The House of Commons debated creative industries.",
    "The attribution of this work to the painter is disputed.",
    "Please cc me on the mail by Friday.",
    "The domain name is listed in a public register.",
    "Mozilla published a new version of its browser.",
    "The source code and documentation files are in this folder.",
    "The foundation is dedicated to international public health.",
    "Smoking is strictly prohibited in any part of this building.",
    "The software is distributed in source and binary forms.",
    "Each contributor has a unique identifier.",
    "The use of this site is subject to the following terms and conditions.",
    "Licensed under the Eclipse Public License, Version 2.0.",
    "Licensed under the Artistic License.",
    "Distributed under the Boost Software License, Version 1.0.",
    "This font is licensed under the Open Font License.",
    "This project is released under the terms of the zlib license.",
    "This work is available under the Open Government Licence.",
    "SPDX-License-Identifier: EPL-2.0",
    "SPDX-License-Identifier: Zlib",
    "See the license file for details.",
)
