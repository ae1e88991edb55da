-- uses: responses
SELECT coalesce(CAST(log_day AS VARCHAR), 'unknown') AS response_day,
    if(answers_single, 'single', 'multi') AS branch,
    count(*) AS responses,
    count(*) FILTER (opens) AS with_list,
    count(*) FILTER (opens AND NOT closes) AS truncated,
    truncated / nullif(with_list, 0) AS truncated_share
FROM (
    SELECT *,
        contains(line, if(answers_single, '<RoomStays', '<HotelStay')) AS opens,
        contains(line, if(answers_single, '</RoomStays>', '</HotelStays>')) AS closes
    FROM responses
)
GROUP BY 1, 2
