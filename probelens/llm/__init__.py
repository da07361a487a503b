"""Operations of a training-data pipeline over documents, pages, chats and vectors.

Each module holds one operator with a general interface and a job function of
``(spark, tables_dir)`` that applies it to its whole table.  Code that runs in
Python tasks is shipped with the tasks, so executors need no installed copy of
the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
