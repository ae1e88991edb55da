SELECT line, replace(line, '""', '"') AS json FROM reservation_blobs
