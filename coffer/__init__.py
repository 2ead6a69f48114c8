"""coffer: batch and streaming analytics for vault ledgers whose entries are free text.

Ledger notes name coins as literal tokens (``gold``, ``silver``, ``euro``). The library
counts those tokens per note, sums them into per-vault balances, values the holdings at
fixed exchange rates, joins them to vault master data, finds the leading names and
locations with ties kept, ingests and quarantines raw delimited files, and keeps stored
tables current from streams. Every operation is a lazy DataFrame transformation built
from Spark's own functions, so Catalyst plans it and the work runs on the executors.
"""

__version__ = "0.1.0"
