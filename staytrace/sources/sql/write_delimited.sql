-- uses: flatten_blobs
SELECT array_to_string(list_transform(list_value(*COLUMNS(*)), lambda cell: coalesce(cell, 'null')), ',') AS line
FROM flatten_blobs
