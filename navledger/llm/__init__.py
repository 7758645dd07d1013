"""Text preprocessing operators for language model training.

Each module implements an operator, or part of one, as DataFrame functions. ``reports`` applies
them to the tables in a data directory. Nothing else in the library depends on this package.

Documents are rows with a BIGINT ``doc_id`` and a ``text``. All operators share the same contract:
null text is treated as empty, text is never truncated, every input row produces its own output
row even if its id is null or duplicated, other columns are never read, and empty input produces
empty output.
"""

from navledger.session import register_module_by_value

register_module_by_value(__name__)
