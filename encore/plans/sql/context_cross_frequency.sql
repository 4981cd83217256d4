-- Plays and replay rate per screen+tab+type combination, nulls as one space.
SELECT coalesce(source_screen_name, ' ') || '+' || coalesce(source_system_tab, ' ') || '+'
         || coalesce(source_type, ' ') AS "cross",
       count(*)::BIGINT AS plays, sum(CASE WHEN target = 1 THEN 1 ELSE 0 END)::BIGINT AS replays,
       avg(CASE WHEN target = 1 THEN 1.0 ELSE 0.0 END)::DOUBLE AS replay_rate
FROM plays GROUP BY 1
