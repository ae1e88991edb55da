WITH cut AS (
    SELECT report_id, string_split(regexp_split_to_array(line, '\][[:space:]]1\|')[2], '|') AS cuts FROM report_logs
), kept AS (
    SELECT report_id, cuts[1:list_max(list_transform(cuts, lambda piece, n: if(piece = '', 1, n)))] AS sections FROM cut
)
SELECT report_id, sections[1] AS header, sections[2] AS property, sections[3:] AS room_stays FROM kept
