WITH turns AS (
    SELECT DISTINCT conv_id, turn, coalesce(role, 'unknown') AS speaker, coalesce(text, '') AS text FROM conversations
),
placed AS (
    SELECT *, coalesce(sum(length(text) + length(speaker) + 32) OVER earlier, 0)::BIGINT AS place, place // 250000 AS part
    FROM turns
    WINDOW earlier AS (
        PARTITION BY conv_id ORDER BY turn NULLS LAST, speaker, text ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
),
parts AS (SELECT conv_id, part, min(place) AS first_place FROM placed GROUP BY conv_id, part),
participants AS (
    SELECT conv_id, speaker, min(place) AS first_place FROM placed WHERE speaker != 'system' GROUP BY conv_id, speaker
),
openings AS (SELECT conv_id, min(first_place) AS opening_end FROM participants GROUP BY conv_id),
repeated AS (
    SELECT p.conv_id, p.part, t.place, t.speaker, t.text, false AS is_new
    FROM parts p
    JOIN openings o ON o.conv_id IS NOT DISTINCT FROM p.conv_id
    JOIN placed t ON t.conv_id IS NOT DISTINCT FROM p.conv_id AND t.place < p.first_place
    WINDOW same_part AS (PARTITION BY p.conv_id, p.part)
    QUALIFY t.place < o.opening_end
        OR t.place = max(t.place) FILTER (t.speaker = 'system') OVER same_part
        OR t.place = max(t.place) OVER same_part
),
shown AS (FROM repeated UNION ALL SELECT conv_id, part, place, speaker, text, true FROM placed),
messages AS (
    SELECT
        v.conv_id, t.part, v.speaker, t.place, t.is_new AND t.speaker = v.speaker AS is_learned,
        t.text || '<|im_end|>' AS body,
        '<|im_start|>'
        || CASE t.speaker WHEN v.speaker THEN 'assistant' WHEN 'system' THEN 'system' ELSE 'user name=' || t.speaker END
        || chr(10) || body || chr(10) AS rendered
    FROM participants v JOIN shown t ON t.conv_id IS NOT DISTINCT FROM v.conv_id
),
located AS (
    SELECT *, (sum(length(rendered)) OVER (PARTITION BY conv_id, part, speaker ORDER BY place) - 1)::INT AS body_end
    FROM messages
)
SELECT
    conv_id, part, speaker, count(*)::INT AS n_turns, string_agg(rendered, '' ORDER BY place) AS text,
    coalesce(
        list({'start': (body_end - length(body))::INT, 'end': body_end} ORDER BY place) FILTER (is_learned), []
    ) AS loss_spans
FROM located GROUP BY conv_id, part, speaker
