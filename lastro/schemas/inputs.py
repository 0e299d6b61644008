"""Input tables for all queries and jobs."""

from lastro.schemas.feeds import FEEDS, RESPONSES
from lastro.schemas.star import LOAD_LOG
from lastro.schemas.statements import STATEMENT_FILES, STATEMENTS
from lastro.schemas.tolls import TOLL_ARCHIVES, TOLL_FILES

STAGED_TABLES = (*(feed.table for feed in FEEDS), STATEMENTS)
RAW_TABLES = (RESPONSES, STATEMENT_FILES, TOLL_ARCHIVES, TOLL_FILES)
INPUT_TABLES = (*STAGED_TABLES, *RAW_TABLES, LOAD_LOG)
