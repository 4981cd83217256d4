-- Recording codes that are not well formed, with the upper-cased code minus hyphens and spaces if that is.
SELECT song_id, isrc,
       CASE WHEN regexp_full_match(upper(regexp_replace(isrc, '[- ]', '', 'g')), '[A-Z]{2}[A-Z0-9]{3}[0-9]{7}')
            THEN upper(regexp_replace(isrc, '[- ]', '', 'g')) END AS normalised
FROM song_extra
WHERE isrc IS NOT NULL AND NOT regexp_full_match(isrc, '[A-Z]{2}[A-Z0-9]{3}[0-9]{7}')
