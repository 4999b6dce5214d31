"""Operators that turn raw text and web pages into training data for language models.

Most take a DataFrame of documents (``doc_id``, ``text``) or pages (``page_id``, ``url``, ``html``) and
follow these conventions: texts are processed in full, null text is treated as empty, each input row
produces one output row even if it is a duplicate or has no id, and empty input produces empty output.
Other columns never affect the result. Added columns overwrite existing columns of the same name.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
