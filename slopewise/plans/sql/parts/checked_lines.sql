-- Every data line of the waiting files, with its fields and the reason if it is bad.
WITH lines AS (
    SELECT file_name, feed, generate_subscripts(parts, 1) AS line_no, unnest(parts) AS line
    FROM (SELECT *, regexp_split_to_array(content, '\r?\n') AS parts FROM import_files)
), csv AS (
    SELECT *, list_transform(string_split(line, ';'), lambda x: nullif(x, '')) AS fields,
        feed = 'piste_csv' AS is_piste,
        list_select(fields, if(is_piste, [3, 4, 5, 15, 18], [])) AS ints,
        list_select(fields, if(is_piste, [12, 13, 17], [2])) AS bigints
    FROM lines
    WHERE feed IN ('piste_csv', 'visit_csv') AND line_no > 1 AND line <> ''
), dump AS (
    SELECT *, regexp_extract(
        line,
        '^INSERT INTO public\.tracking \(persona_guid, slopes_and_lifts\) VALUES '
            || $$\((NULL|'(?:[^']|'')*'), (NULL|'(?:[^']|'')*')\);\z$$,
        ['a', 'b']
    ) AS found
    FROM lines
    WHERE feed = 'session_dump' AND line <> '' AND line NOT LIKE '--%'
)
SELECT file_name, line_no, feed, line, fields,
    CASE
        WHEN len(fields) <> if(is_piste, 18, 3) THEN 'field_count'
        WHEN len(list_filter(ints || bigints, lambda x: NOT regexp_full_match(x, '[+-]?[0-9]+'))) > 0
            OR list_count(try_cast(ints AS INT[])) < list_count(ints)
            OR list_count(try_cast(bigints AS BIGINT[])) < list_count(bigints) THEN 'bad_integer'
        WHEN NOT is_piste AND fields[3] IS DISTINCT FROM
            strftime(try_strptime(fields[3], '%d/%m/%Y %H:%M'), '%d/%m/%Y %H:%M') THEN 'bad_time'
    END AS reason
FROM csv
UNION ALL
SELECT file_name, line_no, feed, line,
    list_transform([found.a, found.b], lambda x: replace(nullif(x, 'NULL')[2:-2], $$''$$, $$'$$)),
    if(found.a = '', 'bad_statement', NULL)
FROM dump
