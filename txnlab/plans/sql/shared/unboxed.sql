cell.type AS type,
CASE WHEN cell.type = 'DOUBLE' AND cell.text IN ('-0.0', '-nan') THEN cell.text[2:]
     ELSE cell.text END AS val,
CASE WHEN cell.type != 'VARCHAR' THEN try_cast(cell.text AS DOUBLE) + 0 END AS num_value,
CASE WHEN cell.type = 'VARCHAR' THEN cell.text END AS text_value
