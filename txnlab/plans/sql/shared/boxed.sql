-- Every column as its type and its text, so that columns of any type can be unpivoted together.
{'type': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR} AS '\0'
